import xxhash

from cohortscope.llm.components import connected_components
from cohortscope.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, k=4):
    """Bit by bit, from the definition."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest reachable node of each, by repeated passes over all links."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def signed(x):
    return x - ((x >> 63) << 64)


def test_fingerprints_follow_the_definition(prose):
    for text in [None, "", " \t\n", "One", "one TWO three", prose(500), "É É x\x1cy z w v", "a b c d " * 9]:
        assert fingerprint(text, 4) == signed(plain_fingerprint(text))


def test_links_connect_every_pair_within_the_distance(spark):
    import random

    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {signed(rng.getrandbits(64)) for _ in range(300)}
    for c in centres:
        for _ in range(60):
            x = c
            for b in rng.sample(range(64), rng.randint(0, 5)):
                x ^= 1 << b
            prints.add(signed(x))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for bits in (1, 3, 4):
        near = [(a, b) for a in prints for b in prints if a < b and bin((a ^ b) % 2**64).count("1") <= bits]
        expected = groups(near, prints)
        for bucket in (3, 256):  # crowded entries take the other way
            found = [(r.a, r.b) for r in fingerprint_links(table, bits, bucket).collect()]
            assert all(bin((a ^ b) % 2**64).count("1") <= bits for a, b in found)
            assert groups(found, prints) == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_with_odd_rows(make_docs, prose):
    base = prose(400)
    changed = base.split()
    changed[200] = "changed"
    texts = [base, " ".join(changed), base.upper(), prose(300), None, "", "\n", "one", "One", base]
    ids = [10, 11, 12, 13, 14, 15, 16, 17, 18, 10]
    rows = near_duplicates(make_docs(texts, ids)).collect()
    assert len(rows) == 10
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = groups(near, prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints
    }
    assert near_duplicates(make_docs([])).count() == 0


def test_null_ids_and_extra_columns(make_docs):
    docs = make_docs(["same words here", "same words here", "other"], [None, 3, None]).withColumnRenamed("source", "print")
    assert sorted((r.component_id is None, r.component_id) for r in near_duplicates(docs).collect()) == [
        (False, 3), (False, 3), (True, None),
    ]
