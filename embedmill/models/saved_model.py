"""Sentence encoder backed by a pretrained TensorFlow SavedModel."""

from dataclasses import dataclass

import numpy as np

from embedmill import storage
from embedmill.models.encoder import INPUT_NAMES, Encoder, task_threads

GRAPH_FILE = "saved_model.pb"
_WEIGHTS_FOLDER = "variables"


@dataclass(frozen=True)
class SavedModelEncoder:
    """Runs a model that maps a dictionary keyed by `INPUT_NAMES` to a dictionary of outputs.

    Published BERT-style encoders have this interface. Their preprocessing model is not needed, only
    its `vocab.txt`. TensorFlow reads the model directory directly on each worker.
    """

    uri: str
    output_name: str
    digest: str

    @classmethod
    def from_folder(
        cls, path: str, output_name: str = "pooled_output"
    ) -> "SavedModelEncoder":
        uri = storage.qualify_path(path)
        weight_uris = filter(storage.exists, [f"{uri}/{_WEIGHTS_FOLDER}"])
        digest = storage.content_digest(f"{uri}/{GRAPH_FILE}", *weight_uris)
        return cls(uri, output_name, f"{output_name}:{digest}")

    def load(self) -> Encoder:
        try:
            import tensorflow as tf
        except ImportError as error:
            raise ImportError(
                "SavedModel encoders need tensorflow on every executor."
            ) from error
        tf.config.threading.set_intra_op_parallelism_threads(task_threads())
        tf.config.threading.set_inter_op_parallelism_threads(1)
        is_local = self.uri.startswith("file:")
        model = tf.saved_model.load(
            storage.locate(self.uri)[1] if is_local else self.uri
        )

        def encoder(*inputs: np.ndarray) -> np.ndarray:
            feed = dict(zip(INPUT_NAMES, map(tf.constant, inputs)))
            return np.asarray(model(feed, training=False)[self.output_name])

        return encoder
