import numpy as np
import pytest

from cohortscope.llm import bpe
from cohortscope.llm.queries import training_sequences
from cohortscope.llm.training_order import Layout, Permutation, order_sequences, read_shard, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation_is_one_to_one_and_reversible(size):
    order = Permutation(size, key=9)
    slots = order.slots(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert (order.indices(slots) == np.arange(size)).all()
    if size >= 1000:
        assert (slots != np.arange(size)).mean() > 0.9
        assert (slots != Permutation(size, key=10).slots(np.arange(size))).mean() > 0.9


def stored(spark, tmp_path, texts):
    rows = [(i, None if t is None else t.encode()) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, ids binary").repartition(4).write.parquet(str(tmp_path / "tokens"))
    return spark.read.parquet(str(tmp_path / "tokens"))


def test_shards_hold_every_token_once_in_slot_order(spark, tmp_path, prose):
    texts = [prose(n) for n in range(1, 60)] + [None, "", "line\nends\n", prose(5000), "twice", "twice"]
    layout = Layout(sequence_ids=64, shard_records=50)
    ordered = order_sequences(stored(spark, tmp_path, texts), layout, 1, b"\xff", b"\xfe")
    write_shards(ordered, layout, str(tmp_path / "shards"))
    rows = sorted(ordered.collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    records = []
    for shard in range(-(-len(rows) // 50)):
        files = [f for f in (tmp_path / "shards" / f"shard={shard}").iterdir() if f.name.startswith("part-")]
        assert len(files) == 1 and files[0].stat().st_size % layout.stride == 0
        records += read_shard(spark, str(tmp_path / "shards"), shard, layout).collect()
    assert records == [bytes(r.sequence) for r in rows]
    # undoing the permutation gives back the stream of whole documents
    index = Permutation(len(rows), 1).indices(np.arange(len(rows)))
    stream = b"".join(records[slot] for slot in np.argsort(index)).replace(b"\xfe", b"")
    assert sorted(stream.split(b"\xff")[:-1]) == sorted((t or "").encode() for t in texts)


def test_empty_table_and_wider_ids(spark, tmp_path):
    tokens = stored(spark, tmp_path, ["abcdefgh", "ab"])
    layout = Layout(sequence_ids=3, id_bytes=2, shard_records=10)
    rows = order_sequences(tokens.coalesce(1), layout, 1, b"\xff\xff", b"\xfe\xfe").collect()
    assert len(rows) == 3 and all(len(r.sequence) == 6 for r in rows)
    assert order_sequences(tokens.limit(0), layout, 1, b"\xff\xff", b"\xfe\xfe").count() == 0


def test_sequences_hold_the_tokens_of_the_documents(spark, make_docs, ranks, prose):
    texts = [prose(n) for n in range(40)] + [None, "naïve 漢字\nline", "twice", "twice"]
    coder, layout = bpe.encoding(ranks), Layout(sequence_ids=32, id_bytes=4)
    rows = training_sequences(spark, make_docs(texts), layout).collect()
    index = Permutation(len(rows), 42).indices(np.array([r.slot for r in rows]))
    stream = np.frombuffer(b"".join(bytes(rows[i].sequence) for i in np.argsort(index)), "<u4")
    stream = stream[stream != coder.n_vocab + 1]
    parts = np.split(stream, np.flatnonzero(stream == coder.n_vocab) + 1)[:-1]
    assert sorted(p[:-1].tolist() for p in parts) == sorted(coder.encode_ordinary(t or "") for t in texts)
