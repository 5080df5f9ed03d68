"""Cutting record batches by the size of their texts."""

import pyarrow as pa

from tabml.llm.batches import slices


def test_slices_keep_all_rows_in_order():
    texts = ["abc", None, "", "x" * 50, "de", "f" * 10, None]
    part = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], ["doc_id", "text"])
    cut = list(slices(iter([part, part.slice(0, 0)]), size=10))
    assert [p.num_rows for p in cut] == [3, 1, 1, 2]
    assert [t for p in cut for t in p.column(1).to_pylist()] == texts


def test_slices_of_lists():
    part = pa.RecordBatch.from_arrays([pa.array([1, 2, 3]), pa.array([[1, 2], None, [3]], pa.list_(pa.int32()))], ["a", "b"])
    assert [p.num_rows for p in slices(iter([part]), size=8)] == [2, 1]
