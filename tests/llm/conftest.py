import pytest

from wellspark.llm import blocks


@pytest.fixture
def many_shards(monkeypatch):
    """Force the large-corpus code path on small inputs: many shards and a multi-hop shuffle."""
    monkeypatch.setattr(blocks, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
