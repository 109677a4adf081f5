"""Stub encoders for checking which texts were encoded."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from embedmill.models import EncoderConfig


@dataclass(frozen=True)
class _EncoderStub:
    function: Callable
    digest: str = "always the same"

    def __call__(self, *inputs):
        return self.function(*inputs)


def with_stub_encoder(
    config: EncoderConfig, encode_fn: Callable | None = None
) -> EncoderConfig:
    """Return a copy of `config` with a stub encoder.

    The stub's digest is fixed, so runs and tables treat the config as unchanged for any `encode_fn`.
    """
    return replace(config, encoder=_EncoderStub(encode_fn or config.encoder))


def failing_encoder(word_ids, mask, type_ids):
    raise RuntimeError("The encoder is out of order.")
