"""A trie of conversations: which openings they share, and how much text sharing them saves.

Identical conversations are first collapsed into one weighted sequence.  A node of
the trie is a distinct run of first turns; it is known by a fingerprint, the running
sum of one hash for each turn and its place.  So no conversation has to fit into
one task, and all counts are sums over the prefixes of the weighted sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.joins import attach
from tabml.llm.storage import stored
from tabml.operators.cumulative import running_sums

#: Neighbouring ids are listed in groups of two to this power.
ID_BITS = 10
_SUMS = ["_a", "_b", "_c", "_d"]


def turn_marks(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``conv_id``, ``place`` in the conversation from 1, fingerprints and length of every turn.

    Turns are ordered by ``turn_col``, null first, and where it is equal by
    fingerprint.  A null role or text counts as empty; rows without an id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    marks = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("_turn"),
        F.xxhash64(role, text).alias("mark"),
        F.xxhash64(F.lit(1), role, text).alias("mark2"),
        F.length(text).cast("long").alias("chars"),
    )
    ordered = marks.select(
        "conv_id", F.struct("_turn", "mark", "mark2").alias("_at"), "mark", "mark2", "chars", F.lit(1).alias("_one")
    )
    placed = running_sums(ordered, ["conv_id"], "_at", ["_one"])
    return placed.select("conv_id", F.col("_one_cum").alias("place"), "mark", "mark2", "chars")


def with_shared_openings(marks: DataFrame, ids: DataFrame, first: Column, length: Column, longest: int) -> DataFrame:
    """Give conversations the first turns of another one in the place of as many of their own.

    ``first`` is the id of the conversation that ``conv_id`` takes its first ``length``
    turns from, of which there are ``longest`` at most.  All are taken if there are
    fewer, none if that conversation does not exist.
    """
    openings = marks.where(F.col("place") <= longest).withColumnRenamed("conv_id", "_first")
    taken = ids.select("conv_id", first.alias("_first"), length.alias("_length")).join(openings, "_first")
    own = marks.where(F.col("place") > length)
    return own.unionByName(taken.where(F.col("place") <= F.col("_length")).select(marks.columns))


def _fingerprint(sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", *sums)))


def _prefixes(marks: DataFrame, ids: DataFrame) -> DataFrame:
    """A row for every conversation and number of first turns, from none to all.

    ``left`` is the text from the last of these turns to the end.
    """
    root = ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("place", "mark", "mark2", "chars")])
    rows = marks.unionByName(root).withColumn("_one", F.lit(1))
    counted = running_sums(rows, ["conv_id"], "place", ["_one"])
    depth = F.col("_one_cum") - 1
    # Halves of two hashes: sums of 32 bits stay exact for two billion turns.
    hashes = [F.xxhash64(depth, *pair) for pair in (("mark", "mark2"), ("mark2", "mark"))]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
    hashed = counted.select(
        "conv_id",
        depth.alias("depth"),
        (F.col("_one_total") - 1).alias("length"),
        "chars",
        *[half.alias(name) for half, name in zip(halves, _SUMS)],
    )
    summed = running_sums(hashed, ["conv_id"], "depth", [*_SUMS, "chars"])
    before = _fingerprint([F.col(f"{c}_cum") - F.col(c) for c in _SUMS])
    return summed.select(
        "conv_id",
        "depth",
        "length",
        "chars",
        (F.col("chars_total") - F.col("chars_cum") + F.col("chars")).alias("left"),
        _fingerprint([F.col(f"{c}_cum") for c in _SUMS]).alias("node"),
        F.when(F.col("depth") > 0, before).alias("parent"),
    )


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values, in order and joined by commas.

    Ids are joined in small groups everywhere at once; only the hash itself has to
    read a node's ids one after another, and it does so in a stream.
    """
    near = F.shiftright("conv_id", ID_BITS).alias("near")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    groups = ends.groupBy("node", near).agg(ids.alias("ids"))

    def hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for part in parts:
            done = []
            for of, ids in zip(part.column("node").to_pylist(), part.column("ids").to_pylist()):
                if of == node:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = of, hashlib.sha256()
                digest.update(ids.encode())
            yield _batch(done)
        if digest:
            yield _batch([(node, digest.hexdigest())])

    return groups.repartition("node").sortWithinPartitions("node", "near").mapInArrow(
        hashes, "node binary, ends_sha256 string"
    )


def _batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])


def prefix_trie(marks: DataFrame, ids: DataFrame) -> DataFrame:
    """The trie of the conversations ``ids`` (unique ``conv_id``) with the turns ``marks``.

    One row per distinct run of first turns, from the root without turns:

    - ``conv_id``: the smallest conversation that starts so; its first ``depth``
      turns are the node's text.  ``parent_conv_id`` is the parent's, null for the root.
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, turns
      that follow, and nodes below (or this one) that nothing follows.
    - ``saved_chars``: text that is stored once instead of repeated, here and below.
    - ``ends_sha256``: hash of the conversations that end here.

    Repeated conversations count each; one without turns ends at the root.  Without
    conversations there is no row.
    """
    prefixes = stored(_prefixes(marks, ids))
    whole = prefixes.where(F.col("depth") == F.col("length"))
    sequences = stored(
        whole.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("weight"),
            (F.first("length") + 1).alias("n_rows"),
        )
    )
    weighted = attach(prefixes, sequences.drop("node"), ["conv_id"], "n_rows")
    nodes = stored(
        weighted.groupBy("node").agg(
            F.min(F.struct("conv_id", "left")).alias("first"),
            F.sum("weight").alias("n_convs"),
            F.max(F.col("depth") < F.col("length")).alias("inner"),
            *[F.first(c, ignorenulls=True).alias(c) for c in ("depth", "chars", "parent")],
        )
    )
    leaves = sequences.join(nodes.where("inner"), "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # Every node belongs to its first conversation, which so has a run of nodes down to its end.
    runs = nodes.groupBy("first.conv_id").agg(F.max("first.left").alias("run"))
    facts = stored(
        sequences.drop("node").join(leaves, "conv_id", "left").join(runs, "conv_id", "left").na.fill(0, ["leaf", "run"])
    )
    # All text below a node, less what remains of it when each node's own is kept once.
    saved = F.col("weight") * F.col("left") - F.least("left", "run")
    below = (
        attach(prefixes, facts, ["conv_id"], "n_rows")
        .groupBy("node")
        .agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_chars"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    full = stored(
        nodes.join(below, "node")
        .join(children, "node", "left")
        .join(_hashed_ids(whole.select("node", "conv_id")), "node", "left")
        .select(
            "node",
            "parent",
            F.col("first.conv_id").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("n_convs").cast("long").alias("n_convs"),
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.col("n_leaves").cast("long").alias("n_leaves"),
            F.col("saved_chars").cast("long").alias("saved_chars"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
    parents = full.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n")
    )
    root = full.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = attach(full, parents, ["parent"], "_n").drop("_n").unionByName(root)
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"
    )
