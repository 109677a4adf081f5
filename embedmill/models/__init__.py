"""Vocabularies and sentence encoders, defined as lightweight picklable specs that each task loads locally."""

from embedmill.models.encoder import Encoder, EncoderConfig, EncoderLoader
from embedmill.models.onnx import OnnxEncoder
from embedmill.models.piece_sum import PieceSumEncoder
from embedmill.models.probe import OrderProbeEncoder
from embedmill.models.saved_model import SavedModelEncoder
from embedmill.models.vocabulary import Vocabulary

__all__ = [
    "Encoder",
    "EncoderConfig",
    "EncoderLoader",
    "OnnxEncoder",
    "OrderProbeEncoder",
    "PieceSumEncoder",
    "SavedModelEncoder",
    "Vocabulary",
]
