"""Sentence encoder backed by a pretrained ONNX model."""

import posixpath
import re
from dataclasses import dataclass

import numpy as np

from embedmill import storage
from embedmill.models.encoder import Encoder, task_threads

# Input names that exported BERT-style models use for the word ids, mask and type ids.
_INPUT_NAMES = (
    ("input_word_ids", "input_ids"),
    ("input_mask", "attention_mask"),
    ("input_type_ids", "token_type_ids", "segment_ids"),
)
_INPUT_TYPES = {
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
    "tensor(float)": np.float32,
}
# Matches a tensor's external data entry: the key "location", then a length-prefixed file name.
_WEIGHT_FILE_ENTRY = re.compile(
    rb"\n\x08location\x12(?=([\x01-\x7f])(.{1,127}))", re.DOTALL
)


@dataclass(frozen=True)
class OnnxEncoder:
    """Runs a model with ONNX Runtime and uses one of its outputs as the sentence vector.

    The model must support dynamic batch size and sequence length. Its weights may be stored in
    external data files in the model's directory. Each worker reads the files directly and uses one
    thread per CPU allocated to the Spark task.
    """

    uri: str
    output_name: str
    providers: tuple[str, ...]
    weight_files: tuple[str, ...]
    digest: str

    @classmethod
    def from_file(
        cls,
        path: str,
        output_name: str = "pooled_output",
        providers: tuple[str, ...] = ("CPUExecutionProvider",),
    ) -> "OnnxEncoder":
        uri = storage.qualify_path(path)
        entries = _WEIGHT_FILE_ENTRY.findall(storage.read_bytes(uri))
        weight_files = sorted({name[: length[0]].decode() for length, name in entries})
        digest = storage.content_digest(
            uri, *(_sibling_uri(uri, name) for name in weight_files)
        )
        return cls(
            uri,
            output_name,
            tuple(providers),
            tuple(weight_files),
            f"{output_name}:{digest}",
        )

    def load(self) -> Encoder:
        session = self._open_session()
        input_specs = {
            spec.name: (_input_position(spec.name), _INPUT_TYPES[spec.type])
            for spec in session.get_inputs()
        }

        def encoder(*inputs: np.ndarray) -> np.ndarray:
            feed = {
                name: inputs[index].astype(dtype, copy=False)
                for name, (index, dtype) in input_specs.items()
            }
            return session.run([self.output_name], feed)[0]

        return encoder

    def _open_session(self):
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "ONNX encoders need onnxruntime on every executor."
            ) from error
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_threads()
        options.inter_op_num_threads = 1
        weights = [
            storage.read_bytes(_sibling_uri(self.uri, name))
            for name in self.weight_files
        ]
        if weights:
            sizes = [len(content) for content in weights]
            options.add_external_initializers_from_files_in_memory(
                self.weight_files, weights, sizes
            )
        return onnxruntime.InferenceSession(
            storage.read_bytes(self.uri), options, self.providers
        )


def _sibling_uri(uri: str, name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(
            f"The model {uri} wants weights from outside its folder: {name}"
        )
    return f"{posixpath.dirname(uri)}/{name}"


def _input_position(name: str) -> int:
    for position, aliases in enumerate(_INPUT_NAMES):
        if name in aliases:
            return position
    raise ValueError(
        f"The model wants an input '{name}'; known inputs are {_INPUT_NAMES}."
    )
