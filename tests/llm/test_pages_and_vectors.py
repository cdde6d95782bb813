"""Web archives by exact round trip, and vector operators against brute force, on small made-up rows."""

import io
import zipfile

import numpy as np

from skytrace.llm import vector_dedup
from skytrace.llm.archives import read_archives, stored_members, write_archives
from skytrace.llm.graph_search import nearest_vectors
from skytrace.llm.vector_dedup import link_vectors


class Bytes(io.BytesIO):
    def size(self):
        return len(self.getvalue())

    def read_at(self, count, at):
        return self.getvalue()[at: at + count]


def test_stored_members_of_plain_and_zip64_files():
    for wide in (False, True):
        file = Bytes()
        with zipfile.ZipFile(file, "w") as archive:
            for name in ("a", "b/c"):
                with archive.open(zipfile.ZipInfo(name), "w", force_zip64=wide) as member:
                    member.write(name.encode() * 9)
        assert {k: file.read_at(n, at) for k, (at, n) in stored_members(file).items()} == {"a": b"a" * 9, "b/c": b"b/c" * 9}


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/é\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (9, "v", ""), (4, "w", "x\r\n\r\ny"),
            (None, "z", "lost")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"))
    found = {r.page_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        2: ("response", None, 9), 5: ("revisit", 2, 9), 3: ("response", None, 0), 9: ("revisit", 3, 0),
        4: ("response", None, 6)}
    assert found[4].payload == b"x\r\n\r\ny" and found[5].url == "http://a/é\n"
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def vectors(n: int) -> list[tuple[int, list[float] | None]]:
    rng = np.random.default_rng(4)
    base = rng.normal(size=(n // 4, 16))
    rows = (base[rng.integers(0, len(base), n)] + 0.15 * rng.normal(size=(n, 16))) * rng.uniform(0.5, 2, (n, 1))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return [(k, v) for k, v in enumerate([*rows.tolist(), *odd])]


def test_vector_links_match_brute_force(spark):
    rows = vectors(300)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = np.array([v for _, v in rows[:300]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    group = np.arange(300)
    for _ in range(300):
        group = np.array([group[row].min() for row in linked])
    found = link_vectors(df, tile_rows=50).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1).tolist(), 0, 0, 0, 0, 0]
    assert [r.component_id for r in found] == [*group.tolist(), 300, 301, 302, 303, 304]
    assert link_vectors(df.limit(0)).count() == 0


def test_vectors_are_stored_once_however_many_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_dedup, "new_run_dir", lambda *_: str(tmp_path))
    df = spark.createDataFrame(vectors(300), "vec_id long, embedding array<double>")
    link_vectors(df, tile_rows=20).collect()
    ids = [vector_dedup._read_tile(str(f))[0] for f in (tmp_path / "tiles").iterdir()]
    assert max(map(len, ids)) <= 20 and sorted(np.concatenate(ids).tolist()) == list(range(300))


def test_nearest_vectors_recall(spark):
    rows = vectors(900)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=400).collect()
    values = np.array([v for _, v in rows[:900]])
    hits = 0
    for query in range(0, 900, 20):
        score = values @ values[query]
        score[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], [score[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 450
    assert nearest_vectors(df.limit(0), df).count() == 0


def test_nearest_vectors_of_exact_copies(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(900, 16))
    values[::3] = values[0]
    values[1::9] = values[1]
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    rows = [(k, v) for k, v in enumerate(values.tolist())] + [(3, values[3].tolist())] * 50
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.where("vec_id in (0, 300, 1)"), k=20, shard_rows=300).orderBy("query_id", "rank").collect()
    for query, copies in ((0, range(0, 900, 3)), (300, range(0, 900, 3)), (1, range(1, 900, 9))):
        assert [r.vec_id for r in found if r.query_id == query] == [k for k in copies if k != query][:20]


def test_vectors_are_compared_within_their_length(spark):
    rows = [(k, v) for k, v in vectors(80) if k < 80]
    short = [(100 + k, v[:3]) for k, v in rows[:10]] + [(200, rows[0][1][:3])]
    mixed = spark.createDataFrame([*rows, *short, (300, [1.0] * 17)], "vec_id long, embedding array<double>")
    alone = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in link_vectors(mixed).collect()}
    assert [found[k] for k, _ in rows] == link_vectors(alone).orderBy("vec_id").collect()
    assert found[200].component_id == found[100].component_id and found[200].n_links and not found[300].n_links
    near = nearest_vectors(mixed, mixed.where("vec_id in (0, 100, 300)"), k=5).orderBy("query_id", "rank").collect()
    assert [r.query_id for r in near] == [0] * 5 + [100] * 5
    assert near[:5] == nearest_vectors(alone, alone.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert all(100 <= r.vec_id <= 200 for r in near[5:])
