"""Tests that Python workers release unused Arrow memory after each batch."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillwise.llm.documents import make_text_udf, slice_batches


@pytest.fixture
def pool(monkeypatch) -> Mock:
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    return pool


def test_memory_is_released_after_each_sliced_batch(pool):
    batch = pa.record_batch({"text": ["a", "b", "c"]})
    assert [
        len(batch_slice) for batch_slice in slice_batches([batch, batch], max_rows=2)
    ] == [2, 1, 2, 1]
    assert pool.release_unused.call_count == 2


def test_memory_is_released_after_each_udf_batch(spark, pool):
    assert make_text_udf(pc.utf8_length, "int", 2).func(
        pa.array(["a", "bb", "ccc"])
    ).to_pylist() == [1, 2, 3]
    assert pool.release_unused.call_count == 1
