"""Round-trip tests for token ids stored in Arrow IPC stream files."""

import shutil

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.token_files import (
    BatchLayout,
    SequenceReader,
    read_documents,
    write_token_files,
)
from ridelake.session import session_with_settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

LAYOUT = BatchLayout(sequence_length=16, sequences_per_batch=4, pad_id=9)
# "!" encodes to token id 0, which these tests also use as the end-of-document id.
ROWS = [(i * 7 % 101, "!" + random_text(i, i % 13 * i % 90)) for i in range(100)]


def read_token_rows(spark, token_dir):
    rows = sorted(
        read_documents(spark, str(token_dir)).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    ]


def expected_token_rows(rows, plain_ids, end_id=0):
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    ):
        yield doc_id, start, (ids := plain_ids(text) + [end_id])
        start += len(ids)


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with a space"
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    index_df = write_token_files(
        documents(session, ROWS), str(path), encoder, end_id=0, layout=LAYOUT
    )
    assert index_df.count() == 3
    return path


def test_documents_round_trip_in_id_order(spark, folder, plain_ids):
    assert read_token_rows(spark, folder) == list(expected_token_rows(ROWS, plain_ids))


def test_batch_schema_uses_fixed_size_lists(folder):
    schema = pa.ipc.open_stream(next(folder.glob("*.arrows"))).schema
    assert schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    assert schema.field("attention_mask").type == pa.list_(pa.bool_(), 16)


def test_reader_supports_zero_copy_random_access(folder, plain_ids):
    reader = SequenceReader(str(folder))
    allocated_before = pa.total_allocated_bytes()
    sequences = [reader[index] for index in reversed(range(len(reader)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(len(ids) == 16 and not ids.flags.owndata for ids, _ in sequences)
    ids, mask = map(np.concatenate, zip(*sequences))
    assert ids[mask].tolist() == [
        i for *_, token_ids in expected_token_rows(ROWS, plain_ids) for i in token_ids
    ]
    assert set(ids[~mask]) == {9}
    with pytest.raises(IndexError):
        reader[len(reader)]


def test_ignores_orphan_file_from_failed_task_attempt(spark, folder, plain_ids):
    shutil.copy(
        next(folder.glob("*.arrows")), folder / "tokens-000000-abandoned.arrows"
    )
    assert read_token_rows(spark, folder) == list(expected_token_rows(ROWS, plain_ids))


@pytest.mark.parametrize("doc_id", [None, 5])
def test_rows_with_same_doc_id_are_split_across_tasks(
    spark, encoder, plain_ids, tmp_path, doc_id
):
    rows = [(doc_id, text) for _, text in ROWS]
    session = session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    index_df = write_token_files(
        documents(session, rows), str(tmp_path / "t"), encoder, end_id=0
    )
    assert index_df.count() == 3
    assert read_token_rows(spark, tmp_path / "t") == list(
        expected_token_rows(rows, plain_ids)
    )


def test_rejects_existing_output_directory(spark, folder, encoder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(folder), encoder, end_id=0)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_and_token_ids_above_uint16_round_trip(
    spark, encoder, plain_ids, tmp_path, rows
):
    write_token_files(
        documents(spark, rows), str(tmp_path / "t"), encoder, end_id=70_000
    )
    assert read_token_rows(spark, tmp_path / "t") == list(
        expected_token_rows(rows, plain_ids, 70_000)
    )
