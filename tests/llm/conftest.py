import pytest

from embedmill.llm import shuffles


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with the salted joins used for tables too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(shuffles, "MAX_FILTER_VALUES", 0)
        monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 5)
