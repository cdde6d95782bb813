"""Jaccard join of texts on word n-grams by vertical partitioning.

All n-grams have one global order: rare ones first, then by hash.  Two texts
as similar as asked share an n-gram among the first of either (the prefix),
so texts meet on those keys.  For the texts that meet, the n-gram order is cut
into fragments; the overlap of a pair is counted in each fragment on its own
and summed per pair.

Texts with equal n-gram sets form one class and take part once.  The linked
groups are found in two steps: each class is first compared with one class in
the middle of those it meets, which joins most of a large group of near copies
with one comparison per member; then every pair that meets and is not yet in
one group is compared.  No pair is skipped unless its two texts are already known
to be in the same group, so the groups are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.store import shuffles_freed, stored
from skytrace.llm.words import shingle_sets, text_array, text_slices
from skytrace.operators.graph import connected_components
from skytrace.session import new_run_dir, work_dir

FRAGMENT_BITS = 2

#: How much meets in one place; these bound a task's memory, not the results: pairs, rows, classes of an n-gram, comparisons.
PAIRS_TOGETHER, ROWS_TOGETHER, MEET_TOGETHER, COMPARED_AT_ONCE = 2_000, 100_000, 1_000, 1_000_000
SPOTS = 1 << 18

#: About how many n-grams a class brings to where it meets others.
NEAR = 32


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """(ids, n-gram sets, class numbers) of each slice of the batches' texts."""
    for batch in batches:
        ids = batch.column(0)
        for at, texts in text_slices(text_array(batch.column(1))):
            sets = list(shingle_sets(texts, n))
            classes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            yield ids.slice(at, len(sets)), sets, classes


def _summaries(docs: DataFrame, n: int, often: int) -> DataFrame:
    """(id, size, class) per text, and rows (gram, hits) for n-grams that one slice holds often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, classes in _sets(batches, n):
            sizes = np.array([len(s) for s in sets], np.int64)
            none = pa.nulls(len(sets), pa.int64())
            yield pa.record_batch([ids, pa.array(sizes), pa.array(classes), none, none],
                                  names=["id", "size", "class", "gram", "hits"])
            first = np.unique(classes, return_index=True)[1]
            grams, hits = np.unique(np.concatenate([sets[k] for k in first]), return_counts=True)
            grams, hits = grams[hits >= often].view(np.int64), hits[hits >= often]
            none = pa.nulls(len(grams), pa.int64())
            yield pa.record_batch([none, none, none, pa.array(grams), pa.array(hits)],
                                  names=["id", "size", "class", "gram", "hits"])

    return docs.mapInArrow(run, "id long, size long, class long, gram long, hits long")


def _prefixes(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(gram, class, place): the keys on which a class meets others and their places in its order, once per class and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets, classes in _sets(batches, n):
            keys, owners = [], []
            for s, c in zip(sets, classes.tolist()):
                if len(s) and c not in seen:
                    seen.add(c)
                    keep = len(s) - -(-percent * len(s) // 100) + 1
                    if len(frequent):
                        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                        common = frequent[at] == s
                        s = np.concatenate([s[~common], s[common]])
                    keys.append(s[:keep])
                    owners.append(c)
            if keys:
                owner = np.repeat(np.array(owners, np.int64), [len(k) for k in keys])
                place = np.concatenate([np.arange(len(k), dtype=np.int32) for k in keys])
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owner), pa.array(place)],
                                      names=["gram", "class", "place"])

    return docs.mapInArrow(run, "gram long, class long, place int")


def _fragments(docs: DataFrame, n: int) -> DataFrame:
    """(class, fragment, grams): each class's n-grams cut by ranges of the hash, once per class and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets, classes in _sets(batches, n):
            new = []
            for k, c in enumerate(classes.tolist()):
                if len(sets[k]) and c not in seen:
                    seen.add(c)
                    new.append(k)
            if not new:
                continue
            grams = np.concatenate([sets[k] for k in new])
            owner = np.repeat(np.arange(len(new)), [len(sets[k]) for k in new])
            part = (grams >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(owner * (1 << FRAGMENT_BITS) + part, prepend=-1))
            low = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            yield pa.record_batch(
                [pa.array(classes[new][owner[cuts]]), pa.array(part[cuts].astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(cuts, len(grams)).astype(np.int32)), pa.array(low))],
                names=["class", "fragment", "grams"])

    return docs.mapInArrow(run, "class long, fragment int, grams array<int>")


def _pairs(met: DataFrame, folder: str, name: str) -> DataFrame:
    """The (class, other) rows with their sizes x and y as distinct (a, b, na, nb) with a < b, stored."""
    one, two = F.struct(F.col("class").alias("c"), F.col("x").alias("n")), F.struct(F.col("other").alias("c"), F.col("y").alias("n"))
    a, b = F.least(one, two), F.greatest(one, two)
    return stored(met.select(a["c"].alias("a"), b["c"].alias("b"), a["n"].alias("na"), b["n"].alias("nb")).distinct(),
                  f"{folder}/pairs-{name}")


def _overlaps(sent: pa.Table, pairs: pa.Table) -> pa.Table:
    """(a, b, both) for the pairs: how many n-grams the two classes share, each class being a sorted list in ``sent``."""
    if not len(sent) or not len(pairs):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "both": pa.array([], pa.int64())})
    sent = sent.sort_by("class").combine_chunks()
    classes, grams = sent["class"].to_numpy(), sent["grams"].combine_chunks()
    sizes = grams.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, codes = np.unique(grams.flatten().to_numpy(), return_inverse=True)
    width = int(codes.max()) + 1
    owner = np.repeat(np.arange(len(classes)), sizes)
    keys = np.sort(owner * width + codes)
    begins = np.cumsum(sizes) - sizes
    a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    # A class without n-grams in this fragment was not sent.
    x, y = (np.minimum(np.searchsorted(classes, c), len(classes) - 1) for c in (a, b))
    known = (classes[x] == a) & (classes[y] == b)
    a, b, x, y = a[known], b[known], x[known], y[known]
    less, more = np.where(sizes[x] <= sizes[y], x, y), np.where(sizes[x] <= sizes[y], y, x)
    both, upto, at = np.zeros(len(a), np.int64), np.cumsum(sizes[less]), 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARED_AT_ONCE, side="right")))
        many = sizes[less[at:to]]
        pair = np.repeat(np.arange(at, to), many)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + begins[less[pair]]
        wanted = keys[place] - less[pair] * width + more[pair] * width
        hit = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        both[at:to] = np.bincount(pair[hit] - at, minlength=to - at)
        at = to
    return pa.table({"a": a, "b": b, "both": both})


def _linked(pairs: DataFrame, docs: DataFrame, n: int, percent: int, folder: str, name: str) -> DataFrame:
    """Of the class pairs, those whose overlap, summed over the fragments, is large enough; stored.

    Classes are dealt into buckets, and the pairs of two buckets are compared
    in one place: a class is sent once per bucket that it has partners in, not
    once per partner.
    """
    buckets = math.ceil(math.sqrt(pairs.count() / PAIRS_TOGETHER)) or 1
    bucket = lambda c: F.pmod(F.xxhash64(c, F.lit(5)), F.lit(buckets))
    pairs = pairs.withColumn("left", bucket("a")).withColumn("right", bucket("b"))
    side = lambda c: F.struct(F.col(c).alias("class"), "left", "right")
    wanted = pairs.select(F.inline(F.array(side("a"), side("b")))).distinct()
    # Most classes without partners are left out before the shuffle, by a table of at most SPOTS rows.
    spot = F.pmod("class", F.lit(SPOTS)).alias("spot")
    some = _fragments(docs, n).withColumn("spot", spot).join(F.broadcast(wanted.select(spot).distinct()), "spot", "left_semi")
    sent = some.drop("spot").repartition("class").dropDuplicates(["class", "fragment"]).join(wanted, "class")
    key = ["fragment", "left", "right"]
    asked = pairs.select("a", "b", "left", "right", F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))).alias("fragment"))
    shared = (sent.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_overlaps, "a long, b long, both long")
              .groupBy("a", "b").agg(F.sum("both").alias("both")))
    linked = (pairs.join(shared, ["a", "b"])
              .where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b"))
    return stored(linked, f"{folder}/links-{name}")


def _first_shared(gram: np.ndarray, x: np.ndarray, y: np.ndarray, near: pa.ListArray, least: np.ndarray) -> np.ndarray:
    """Whether ``gram`` is the smallest n-gram that the lists x and y of ``near`` share, and they share ``least`` or more."""
    sizes = near.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values, codes = np.unique(near.flatten().to_numpy(), return_inverse=True)
    begins, upto = np.cumsum(sizes) - sizes, np.cumsum(sizes[x])
    keys = np.sort(np.repeat(np.arange(len(sizes)), sizes) * len(values) + codes)
    first, at = np.zeros(len(x), bool), 0
    while at < len(x):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARED_AT_ONCE, side="right")))
        many = sizes[x[at:to]]
        pair = np.repeat(np.arange(at, to), many)
        code = keys[np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + begins[x[pair]]] - x[pair] * len(values)
        wanted = y[pair] * len(values) + code
        hit = keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
        both = np.bincount(pair[hit] - at, minlength=to - at)
        earlier = np.bincount(pair[hit & (values[code] < gram[pair])] - at, minlength=to - at)
        first[at:to] = (earlier == 0) & (both >= least[at:to])
        at = to
    return first


def _meetings(placed: DataFrame, percent: int) -> DataFrame:
    """(class, other, x, y): classes of different groups that can be similar enough, with their sizes.

    Where two classes meet on an n-gram, each brings a list of its other
    n-grams.  So a pair is judged on the spot, and only the first n-gram that
    the lists share returns it: the rows are the pairs left to compare, not all
    that meet.  A class with many n-grams has them cut into lists of about
    ``NEAR`` by their last bits; a pair that shares enough of all does so in
    one of the lists at least, in proportion to the list's length.  The classes
    of a frequent n-gram are dealt into ``parts``, and two parts at a time meet.
    """
    # A row goes to every part of its n-gram's classes.
    ranges = math.ceil((placed.agg(F.sum("parts")).first()[0] or 1) / ROWS_TOGETHER)
    own = Window.partitionBy("class")
    cuts = F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(F.col("all") / NEAR)))).cast("long")
    part = F.pmod(F.xxhash64("class", F.lit(9)), F.col("parts"))
    rows = (placed.withColumn("all", F.count("*").over(own)).withColumn("cuts", cuts)
            .withColumn("cut", F.pmod("gram", "cuts")).withColumn("near", F.collect_list("gram").over(Window.partitionBy("class", "cut")))
            .withColumn("part", part)
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("cell", F.xxhash64("gram", F.least("part", "with"), F.greatest("part", "with"))))

    def meet(rows: pa.Table) -> pa.Table:
        # Every row of a class and cut brings the same list: one is kept, and the others are not copied.
        owner, cut = rows["class"].to_numpy(), rows["cut"].to_numpy()
        order = np.lexsort((cut, owner))
        new = np.append(True, (np.diff(owner[order]) != 0) | (np.diff(cut[order]) != 0))
        kept = np.zeros(len(order), bool)
        kept[order[new]] = True
        number = np.empty(len(order), np.int64)
        number[order] = (np.cumsum(kept) - 1)[order[new]][np.cumsum(new) - 1]
        near = rows["near"].filter(pa.array(kept)).combine_chunks()
        rows = rows.drop_columns(["near", "cut"]).append_column("list", pa.array(number)).sort_by("cell")
        cell, gram, owner, place, group, size, part, other, total, cuts, lists = (rows[c].to_numpy() for c in (
            "cell", "gram", "class", "place", "group", "size", "part", "with", "all", "cuts", "list"))
        place, lengths = place.astype(np.int64), near.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.searchsorted(cell, cell)
        many = np.searchsorted(cell, cell, side="right") - starts
        found, upto, at = [], np.cumsum(many), 0
        while at < len(cell):
            to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + COMPARED_AT_ONCE, side="right")))
            x = np.repeat(np.arange(at, to), many[at:to])
            y = np.arange(len(x)) - np.repeat(np.cumsum(many[at:to]) - many[at:to], many[at:to]) + starts[x]
            # Two parts meet in their own cell, a part with itself in another.
            may = (group[x] < group[y]) & (other[x] == part[y])
            x, y = x[may], y[may]
            # They share at most what lies before the n-gram in either set, itself, and what lies behind it in either.
            most = np.minimum(place[x], place[y]) + np.minimum(size[x] - place[x], size[y] - place[y])
            may = (100 + percent) * most >= percent * (size[x] + size[y])
            may &= 100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y])
            x, y = x[may], y[may]
            # The list of the class that is cut more often lies within what the other's list covers.
            x, y = np.where(cuts[x] >= cuts[y], x, y), np.where(cuts[x] >= cuts[y], y, x)
            # Of the n-grams on which two lists meet here, the smallest stands for all.
            order = np.lexsort((gram[x], lists[x] * len(near) + lists[y]))
            x, y = x[order], y[order]
            once = np.append(True, (lists[x[1:]] != lists[x[:-1]]) | (lists[y[1:]] != lists[y[:-1]]))[:len(x)]
            x, y = x[once], y[once]
            least = -(-_least_met(size[x], size[y], percent) * lengths[lists[x]] // total[x])
            first = _first_shared(gram[x], lists[x], lists[y], near, least)
            found.append((x[first], y[first]))
            at = to
        x, y = (np.concatenate(f) for f in zip(*found))
        return pa.table({"class": owner[x], "other": owner[y], "x": size[x], "y": size[y]})

    rows = rows.select("cell", "gram", "class", "place", "group", "size", F.col("part").cast("int"), F.col("with").cast("int"),
                       "all", "cuts", "cut", "near")
    return rows.groupBy(F.pmod("cell", F.lit(ranges))).applyInArrow(meet, "class long, other long, x long, y long")


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                 percent: int = 80, often: int = 3, frequent_from: int = 50,
                 max_frequent: int = 1_000_000) -> DataFrame:
    """(id_col, n_shingles, component_id): texts grouped by word n-gram similarity.

    Two texts link when their sets of distinct word ``n``-grams have a Jaccard
    similarity of at least ``percent`` hundredths.  Words are runs of
    characters other than space and tab to carriage return, with A-Z in lower
    case.  A text of fewer than ``n`` words has its whole word sequence as its
    only element; one without words, or NULL, has none and links with nothing.
    N-grams are compared by 34 bits of their hash, which tells a pair's apart
    unless both texts have a million words or more.
    ``component_id`` is the smallest id reachable by links.  Repeated texts are
    in one group; an empty table gives no rows; other columns are ignored.

    ``often``, ``frequent_from`` and ``max_frequent`` say which n-grams count
    as frequent and come last in the order (at most ``max_frequent`` of them
    are sent to the tasks).  They change how much is compared, never the result.
    """
    work_dir(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        placed = _grouped(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")),
                          n, percent, often, frequent_from, max_frequent)
    first = placed.where("size > 0").groupBy("group").agg(F.min("id").alias("first"))
    return (placed.join(first, "group", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")))


def _grouped(docs: DataFrame, n: int, percent: int, often: int, frequent_from: int, max_frequent: int) -> DataFrame:
    """(id, size, class, group) of each text, stored."""
    folder = new_run_dir(docs.sparkSession, "ngrams")
    found = stored(_summaries(docs, n, often), f"{folder}/summaries")
    members = found.where("size is not null").select("id", "size", "class")
    frequent = (found.where("gram is not null").groupBy("gram").agg(F.sum("hits").alias("hits"))
                .where(F.col("hits") >= frequent_from)
                .orderBy(F.desc("hits"), "gram").limit(max_frequent).select("gram").toPandas())
    frequent = np.sort(frequent["gram"].to_numpy(np.int64).view(np.uint64))
    sizes = members.where("size > 0").groupBy("class").agg(F.first("size").alias("size"))

    # A class most of whose keys are met is in the middle of its near copies: others are compared with it first.
    meeting, own = Window.partitionBy("gram"), Window.partitionBy("class")
    met = F.count("*").over(own) / (F.col("size") - F.ceil(percent * F.col("size") / 100) + 1)
    keys = (_prefixes(docs, n, percent, frequent).repartition("gram").dropDuplicates(["gram", "class"])
            .withColumn("n", F.count("*").over(meeting)).where("n > 1").select("gram", "class", "place")
            .join(sizes, "class").withColumn("met", met))
    keys = stored(keys, f"{folder}/keys")
    # One comparison per class: with the class that leads most of its keys.
    lead = F.max(F.struct("met", "class", "size")).over(meeting)
    first = (keys.withColumn("lead", lead).where(F.col("lead.class") != F.col("class"))
             .groupBy("class", F.col("lead.class").alias("other"))
             .agg(F.count("*").alias("count"), F.first("size").alias("x"), F.first("lead.size").alias("y"))
             .where(_may_link("x", "y", "count", percent))
             .groupBy("class").agg(F.max(F.struct("count", "other", "x", "y")).alias("best")).select("class", "best.*"))
    links = _linked(_pairs(first, folder, "first"), docs, n, percent, folder, "first")

    # Then all that meet and are not in one group yet.
    groups = connected_components(links, "a", "b").toDF("class", "group")
    placed = (keys.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
              .withColumn("mixed", F.min("group").over(meeting) != F.max("group").over(meeting))
              .withColumn("parts", F.ceil(F.count("*").over(meeting) / MEET_TOGETHER))
              .where("mixed").select("gram", "class", "place", "group", "size", "parts"))
    placed = stored(placed, f"{folder}/placed")
    rest = _meetings(placed, percent)
    links = links.union(_linked(_pairs(rest, folder, "rest"), docs, n, percent, folder, "rest"))

    groups = connected_components(links, "a", "b").toDF("class", "group")
    placed = members.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    return stored(placed, f"{folder}/members")


def _may_link(x: str, y: str, met: str, percent: int) -> Column:
    """Whether sets of sizes ``x`` and ``y`` whose prefixes share ``met`` n-grams can be similar enough.

    What they share besides lies behind the prefix that ends first, where the
    larger set has ceil(percent * size / 100) - 1 elements at most.
    """
    a, b = F.col(x), F.col(y)
    least = F.ceil(percent * (a + b) / (100 + percent) - 1e-9)
    behind = F.ceil(percent * F.greatest(a, b) / 100 - 1e-9) - 1
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (F.col(met) >= least - behind)


def _least_met(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams the prefixes of sets of sizes ``x`` and ``y`` share at least, by the rule of ``_may_link``."""
    least, behind = -(-percent * (x + y) // (100 + percent)), -(-percent * np.maximum(x, y) // 100) - 1
    return np.maximum(least - behind, 1)
