"""Similarity join on word shingles by T-occurrence search.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. Every shingle has an inverted list of the documents
that hold it, and a linked document must occur in at least T of another's
lists. DivideSkip finds those without reading the longest lists: it merges the
short ones, keeps what occurs often enough there, and looks that up in the long
ones by binary search. Where fewer sets are kept than lists are long, the names
of the long lists are looked up in those sets instead, which counts the same.

This is done in three steps, each over fewer documents. Over the whole corpus the
lists are those of a signature, the 64 smallest shingle names of each document,
and Spark merges them: what occurs in too few lists is out. The lists of all
shingles then tie the rest into families that hold every link; the longest lists
are skipped, so a footer that many pages share ties none of them. Within a
family the search is exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.components import components
from milepost.llm.strings import TO_LOWER, Names, joined, mix, pieces, words
from milepost.session import saved
from milepost.tables import load

SHINGLE_WORDS = 5
PERCENT = 80
SIGNATURE = 64
# Of the 64 smallest names in the union of two linked sets, at least so many are
# in both but for one pair in 10**11. Sets too small to be cut off need no such bound.
SIGNATURE_SHARED = 27
WHOLE_SET = 51
# A block of a family holds about so many sets, or names in them.
FAMILY_BLOCK = 2048
BLOCK_NAMES = 2**20
_STEPS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct names of each text's shingles, A-Z lower-cased; with fewer words, of all words as one."""
    data, starts = joined(texts)
    data = TO_LOWER[data]
    first, end = words(data)
    cuts = np.searchsorted(first, starts)
    word = Names(data).of(first, end)
    windows = np.zeros(max(len(word) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k, step in enumerate(_STEPS):
        windows += word[k:k + len(windows)] * step
    windows = mix(windows)
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            names = np.sort(windows[a:b - SHINGLE_WORDS + 1])
            names = names[np.append(True, names[1:] != names[:-1])]
        else:
            names = mix(np.sum(word[a:b] * _STEPS[:b - a], keepdims=True) + np.uint64(b - a)) if b > a else word[:0]
        sets.append(names)
    return sets


def set_id(names: np.ndarray) -> int:
    """One number for equal sets."""
    return int.from_bytes(hashlib.blake2b(names.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()), batch.column("text_key").slice(at, len(texts)),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([s[:SIGNATURE].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "signature"])


def among(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which of the values are in the sorted row, by binary search."""
    return row[np.minimum(np.searchsorted(row, values), len(row) - 1)] == values


def search(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the sets linked to it, by DivideSkip over the inverted lists of all."""
    sizes = np.array([len(s) for s in sets])
    names, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(names, kind="stable")
    names, holder = names[order], holder[order]
    for q, own in enumerate(sets):
        begin, end = np.searchsorted(names, own), np.searchsorted(names, own, "right")
        longest = np.argsort(begin - end, kind="stable")
        least = -(-PERCENT * len(own) // 100)  # a linked set shares at least this many
        length = int(end[longest[0]] - begin[longest[0]])
        skipped = min(least - 1, int(least / (0.05 * math.log2(length + 1) + 1)))
        long, short = longest[:skipped], longest[skipped:]
        short = short[end[short] - begin[short] > 1]
        seen = np.bincount(np.concatenate([holder[:0], *(holder[begin[i]:end[i]] for i in short)]), minlength=len(sets))
        found = np.flatnonzero(seen >= least - skipped)
        found = found[(found != q) & (100 * np.minimum(sizes[found], len(own)) >= PERCENT * np.maximum(sizes[found], len(own)))]
        shared = seen[found]
        if len(found) < len(long):  # fewer sets than lists: look the lists' names up in each set
            skipped_names = np.sort(own[long])
            shared += np.array([np.count_nonzero(among(skipped_names, sets[f])) for f in found], np.int64)
        else:
            for i in long:
                shared += among(found, holder[begin[i]:end[i]])
        yield q, found[100 * shared >= PERCENT * (sizes[found] + len(own) - shared)]


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            names = pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(at, len(texts)), batch.column("copies").slice(at, len(texts)), names],
                                             ["set_id", "copies", "names"])


def tie_families(sets: DataFrame) -> DataFrame:
    """``(node, component)`` for the ``sets(set_id, names)`` that may have a link: linked sets are in one component.

    A linked set shares at least T of a set's names, so also one of all but its
    T-1 most common. Both sets hold that name, and are tied to its least holder.
    """
    names = sets.select("set_id", F.size("names").alias("size"), F.explode("names").alias("name"))
    shared = (names.groupBy("name").agg(F.count(F.lit(1)).alias("length"), F.min("set_id").alias("least"), F.max("set_id").alias("most"))
              .where("least <> most").drop("most"))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("length"), F.desc("name")))
    ties = (names.join(shared, "name").withColumn("place", place).where(F.col("place") >= F.ceil(F.col("size") * PERCENT / 100))
            .select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    return components(saved(ties.distinct(), "ties"))  # the links are read several times


def _family_links(key: tuple, table: pa.Table) -> pa.Table:
    """Search two blocks of a family (or within one): each linked set with a set it is tied to, and its number of links."""
    ids, blocks, copies = (table.column(c).to_numpy() for c in ("set_id", "block", "copies"))
    sets = [names for chunk in table.column("names").chunks if len(chunk)
            for names in np.split(chunk.flatten().to_numpy().view(np.uint64), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for q, found in search(sets):
        if key[1] != key[2]:
            found = found[blocks[found] != blocks[q]]
        if len(found):
            links[q] = copies[found].sum()
            joined_up = np.unique(label[np.append(found, q)])
            if len(joined_up) > 1:
                label[np.isin(label, joined_up)] = joined_up[0]
    linked = np.flatnonzero(links)
    return pa.table({"a": ids[linked], "b": ids[label[linked]], "links": links[linked]})


def link_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every document, repeated rows included.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``n_links`` the number of documents linked directly. Null texts and those
    without words have no shingles and link with nothing; a null ``doc_id`` is
    never a smallest id unless a component has no other. Other columns are
    ignored. As ids may be null or repeated, ``class`` tells components apart;
    it is null for texts without words. ``text_key`` is the text's hash.

    Equal sets are one set throughout, so thousands of copies cost no more
    than one. A large family is searched in pairs of blocks, each a task of
    bounded size.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    held = saved(rows.mapInArrow(_signatures, "doc_id long, text_key long, n_shingles long, set_id long, signature array<long>"), "signatures")
    sets = held.where("set_id is not null").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_key", "doc_id")).alias("pick"))
    lists = held.select("set_id", "n_shingles", F.explode("signature").alias("name"))
    shared = (lists.groupBy("name").agg(F.count(F.lit(1)).alias("length"), F.min("set_id").alias("least"), F.max("set_id").alias("most"))
              .where("least <> most").select("name", "length"))
    hits = (lists.join(shared, "name").groupBy("set_id")
            .agg(F.collect_set(F.struct("length", "name")).alias("hits"), F.max("n_shingles").alias("size")))
    needed = F.when(F.col("size") <= WHOLE_SET, F.ceil(F.col("size") * PERCENT / 100)).otherwise(SIGNATURE_SHARED).cast("int")
    # What shares T lists shares one of all but its T-1 longest.
    short = F.slice(F.array_sort("hits"), F.lit(1), F.size("hits") - needed + 1)
    probes = saved(hits.where(F.size("hits") >= needed).select("set_id", F.explode(short).alias("hit")).select("set_id", "hit.name"), "probes")
    met = probes.groupBy("name").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least <> most")
    possible = (probes.join(met, "name", "left_semi").select("set_id").distinct().join(sets, "set_id")
                .select("set_id", "copies", "pick.text_key", F.col("pick.doc_id").alias("picked")))
    texts = rows.join(possible, "text_key").where(F.col("doc_id").eqNullSafe(F.col("picked"))).select("set_id", "copies", "text")
    whole = saved(texts.dropDuplicates(["set_id"]).mapInArrow(_whole_sets, "set_id long, copies long, names array<long>")
                  .withColumn("size", F.size("names")), "sets")
    families = saved(tie_families(whole).withColumnRenamed("component", "family"), "families")
    members = whole.join(families, F.col("set_id") == F.col("node")).select("family", "size")
    blocks = F.greatest(F.count(F.lit(1)) / FAMILY_BLOCK, F.sum("size") / BLOCK_NAMES)
    many = members.groupBy("family").agg(F.ceil(blocks).cast("int").alias("blocks"), F.count(F.lit(1)).alias("members")).where("members > 1")
    dealt = (families.join(many, "family").join(whole, F.col("node") == F.col("set_id"))
             .withColumn("block", F.pmod("set_id", "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = saved(dealt.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "set_id", "copies", "names")
                  .groupBy("family", "one", "two").applyInArrow(_family_links, "a long, b long, links long"), "found")
    labels = components(found.select("a", "b"))
    links_of = found.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    classes = (sets.join(labels, F.col("set_id") == F.col("node"), "left").join(links_of, F.col("set_id") == F.col("linked"), "left")
               .select(F.col("set_id").alias("of"), F.coalesce("component", "set_id").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = (held.join(classes, F.col("set_id") == F.col("of")).groupBy(F.col("class").alias("in")).agg(F.min("doc_id").alias("smallest")))
    return (held.join(classes.join(smallest, F.col("class") == F.col("in")), F.col("set_id") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "class", "text_key"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the row with the smallest id stays, with all columns, whatever their names."""
    found = link_documents(docs)
    first = (found.where("n_shingles > 0").groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("pick"))
             .select(F.col("pick.doc_id").alias("id"), F.col("pick.text_key").alias("key")))
    alone = found.where("n_shingles = 0").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    rows = docs.select(F.col("doc_id").alias("of_id"), F.xxhash64("text").alias("of_key"), F.struct("*").alias("row"))
    kept = rows.join(first.union(alone).distinct(), F.col("of_key").eqNullSafe(F.col("key")) & F.col("of_id").eqNullSafe(F.col("id")), "left_semi")
    return kept.dropDuplicates(["of_id", "of_key"]).select("row.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_documents(load(spark, tables_dir, "documents")).drop("class", "text_key")
