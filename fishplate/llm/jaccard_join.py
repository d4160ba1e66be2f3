"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

``segment_index`` assigns each distinct text a few posting lists that together contain all of its matches. Short
lists are verified exhaustively. Long lists are sampled first, which connects a large cluster of near-duplicates at
linear cost. Finally, each probe is compared with every entry of its list that is not already in its component.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.functions.draws import hash_uniform
from fishplate.llm.columns import digest
from fishplate.llm.components import find_connected_components
from fishplate.llm.kernels.segments import SKETCH_WORDS, SimilarityThreshold
from fishplate.llm.kernels.words import as_bytes
from fishplate.llm.segment_index import (
    SHORT_LIST,
    build_index,
    get_component_posting_lists,
    find_candidate_texts,
)
from fishplate.llm.steps import join_results, semi_join_on_key, stored, total
from fishplate.llm.tasks import chunked_text_udf
from fishplate.operators.joins import Lookup, salted_join
from fishplate.operators.ranking import top_n_per_group
from fishplate.runtime.parallel import get_task_count

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Number of entries sampled from a long posting list in the first round, and the growth factor for later rounds.
INITIAL_WIDTH = 64
WIDTH_GROWTH_FACTOR = 32
MEMBERS_PER_TILE = 4096
PAIR_COLUMNS = ["node", "partner"]


def find_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and the text ``digest`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and represented by their set of distinct shingles.
    A text that is too short forms a single shingle. Two texts match if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the minimum id in the connected component of matches. Set sizes are
    computed from 64-bit hashes, but every match is verified against the actual words.

    A null text or one with no words has an empty set and never matches. Duplicate rows are treated like any other
    exact duplicates. A null id is never the minimum, and sharing an id does not make rows match. Other columns are
    ignored.
    """
    join = _SimilarityJoin(docs, threshold, shingle_words)
    roots = join.sets.join(join.roots(), "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    per_text = join.members.filter("n_shingles > 0").groupBy("digest")
    per_text = per_text.agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("copies")
    )
    grouped = stored(
        per_text.join(roots, "digest", "left").filter("copies > 1 OR root IS NOT NULL")
    )
    per_root = Lookup.of(
        grouped.dropna(subset=["root"])
        .groupBy("root")
        .agg(F.min("lowest").alias("lowest_linked"))
    )
    joined = salted_join(
        join.members,
        per_root.join_onto(grouped, ["root"]),
        ["digest"],
        n_rows=F.col("copies"),
    )
    component_id = F.coalesce("lowest_linked", "lowest", "doc_id").alias("component_id")
    return joined.select("doc_id", "n_shingles", component_id, "digest")


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return every matching pair of distinct texts as ``digest`` and ``partner_digest``, the greater of the two.

    Exact duplicates count as one text; use ``columns.digest`` to map a digest back to its rows. Edge cases are
    handled as in ``find_near_duplicates``, which is far cheaper when large clusters of texts all match each other.
    """
    join = _SimilarityJoin(docs, threshold, shingle_words)
    digests = join.sets.select("node", "digest")
    pairs = (
        join.verify_all()
        .filter("is_link")
        .join(digests, "node")
        .join(_rename_to_partner(digests), "partner")
    )
    digest_cols = ["digest", "partner_digest"]
    return pairs.select(F.least(*digest_cols), F.greatest(*digest_cols)).toDF(
        *digest_cols
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each cluster found by ``find_near_duplicates``.

    Rows with the same ``doc_id`` and ``text`` are deduplicated. If all ids in a cluster are null, one row is kept
    per distinct text.
    """
    components = find_near_duplicates(docs, threshold, shingle_words)
    keep = F.bool_and(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("value")
    per_key = components.groupBy(F.struct("doc_id", "digest").alias("key")).agg(
        keep, F.count("*").alias("n_rows")
    )
    duplicate_keys = stored(per_key.filter("NOT value OR n_rows > 1"))

    tmp_col = unique_column_name(docs, "stays_once")
    row_key = F.struct("doc_id", digest().alias("digest"))
    flagged = join_results(docs, row_key, duplicate_keys, tmp_col)
    unique_df = flagged.filter(F.col(tmp_col).isNull()).drop(tmp_col)
    if duplicate_keys.filter("value").isEmpty():
        return unique_df
    rank = F.row_number().over(
        Window.partitionBy(row_key).orderBy(F.xxhash64(F.struct("*").cast("string")))
    )
    return unique_df.union(
        flagged.filter(tmp_col)
        .withColumn(tmp_col, rank)
        .filter(F.col(tmp_col) == 1)
        .drop(tmp_col)
    )


class _SimilarityJoin:
    """Set-similarity self-join over an inverted index of the corpus.

    ``sets`` assigns a ``node`` id to each distinct text that may have a match. ``in_short_lists`` holds the
    candidate pairs from short posting lists. ``probes``, ``postings`` and ``seekers`` describe the long lists.
    """

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.similarity = similarity = SimilarityThreshold(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        size = chunked_text_udf(
            lambda texts: pa.array(similarity.hashed_sets(texts)[1]), "long"
        )("text")
        self.members = stored(
            docs.select("doc_id", digest().alias("digest"), size.alias("n_shingles"))
        )

        candidate_keys = find_candidate_texts(
            docs, total(self.members, "n_shingles"), similarity
        )
        texts = semi_join_on_key(
            docs.select("text"), F.xxhash64("text"), candidate_keys
        ).distinct()
        sketch = chunked_text_udf(similarity.sketches, "array<long>")("text")
        node_cols = {
            "node": F.monotonically_increasing_id(),
            "digest": digest(),
            "sketch": sketch,
        }
        self.sets = stored(
            texts.repartition(get_task_count(docs.sparkSession), "text").withColumns(
                node_cols
            )
        )

        postings, probes, self.seekers = build_index(self.sets, similarity)
        is_short = F.col("length") <= SHORT_LIST
        postings = _rename_to_partner(postings)
        self.sketches = Lookup.of(self.sets.select("node", "sketch"))
        pairs = (
            probes.filter(is_short)
            .join(postings.filter(is_short), "list")
            .filter(self._sizes_fit())
        )
        pairs = pairs.select(*PAIR_COLUMNS, "size", "partner_size").distinct()
        self.in_short_lists = self._likely(
            _join_on_partner(self.sketches, _join_on_node(self.sketches, pairs))
        )
        self.probes = probes.filter(~is_short)
        self.postings = postings.filter(~is_short)
        self.n_probes, self.longest = self.probes.agg(
            F.count("*"), F.coalesce(F.max("length"), F.lit(0))
        ).first()

    def verify_all(self) -> DataFrame:
        """Verify all candidate pairs from both short and long posting lists."""
        in_long_lists = self._close_pairs(self.probes, self.sketches, self.longest)
        return self.verify(self.in_short_lists.union(in_long_lists))

    def roots(self) -> DataFrame:
        """Return ``node`` and ``root`` for every node that is not the minimum of its connected component."""
        sample_size = INITIAL_WIDTH
        verified = self.verify(
            self.in_short_lists.union(
                self._trial_pairs(self.probes, self.sketches, sample_size)
            )
        )
        roots = find_connected_components(_links(verified))
        is_done = not self.n_probes
        while not is_done:
            probes, node_attrs = self._open_probes(roots)
            if not (n_comparisons := total(probes, "length")):
                break
            # A node still unconnected after a sampling round matches at most about one in ``sample_size`` entries.
            is_done = n_comparisons / sample_size <= self.n_probes
            sample_size = sample_size * WIDTH_GROWTH_FACTOR
            if is_done:
                new_pairs = self.verify(
                    self._close_pairs(probes, node_attrs, self.longest), verified
                )
            else:
                new_pairs = self.verify(
                    self._trial_pairs(probes, node_attrs, sample_size), verified
                )
            verified = verified.union(new_pairs)
            roots = find_connected_components(roots.union(_links(new_pairs)))
        return roots

    def verify(self, pairs: DataFrame, verified: DataFrame | None = None) -> DataFrame:
        """Return ``node``, ``partner`` and ``is_link`` for each distinct pair not already in ``verified``."""
        pairs = (
            pairs.select(F.greatest(*PAIR_COLUMNS), F.least(*PAIR_COLUMNS))
            .toDF(*PAIR_COLUMNS)
            .distinct()
        )
        if verified is not None:
            pairs = pairs.join(verified, PAIR_COLUMNS, "left_anti")
        texts = self.sets.select("node", "text")
        is_similar = self.similarity.links
        is_link = chunked_text_udf(
            lambda *arrays: pa.array(map(is_similar, *map(as_bytes, arrays))), "boolean"
        )
        with_texts = pairs.join(texts, "node").join(
            _rename_to_partner(texts), "partner"
        )
        return stored(
            with_texts.select(
                *PAIR_COLUMNS, is_link("text", "partner_text").alias("is_link")
            )
        )

    def _trial_pairs(
        self, probes: DataFrame, node_attrs: Lookup, sample_size: int
    ) -> DataFrame:
        """Pick two candidates per node from ``sample_size`` entries of its longest posting list.

        One has the smallest ``gap``. The other has the smallest hash, so that nodes tend to pick the same one.
        """
        probes = stored(
            top_n_per_group(
                probes, ["node"], [F.desc("length"), "list"], 1, "rank"
            ).drop("rank")
        )
        pairs = self._close_pairs(probes, node_attrs, sample_size)
        choices = (
            F.min_by(F.struct("partner", "gap"), F.struct(by, "partner"))
            for by in ("gap", hash_uniform("partner"))
        )
        return (
            pairs.groupBy("node")
            .agg(F.array(*choices).alias("chosen"))
            .select("node", F.inline("chosen"))
        )

    def _close_pairs(
        self, probes: DataFrame, node_attrs: Lookup, sample_size: int
    ) -> DataFrame:
        """Compare each probe with about ``sample_size`` entries of its posting list, or all if it has no more.

        Lists are split into tiles, and the join emits only pairs that pass the sketch filter. ``node_attrs``
        provides each node's ``sketch``. If it also has a ``component`` column, a probe is only compared with nodes
        in larger components.
        """
        postings = _filter_probed_postings(
            probes,
            self.postings.filter(
                hash_uniform("partner") * F.col("length") <= sample_size
            ),
        )
        probes = _join_on_node(node_attrs, probes)
        postings = _join_on_partner(node_attrs, postings)
        n_tiles = F.ceil(F.least("length", F.lit(sample_size)) / MEMBERS_PER_TILE)
        probes = probes.withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        pairs = probes.join(
            postings.withColumn("tile", F.pmod(F.xxhash64("partner"), n_tiles)),
            ["list", "tile"],
        )
        if "component" in probes.columns:
            pairs = pairs.filter(F.col("component") < F.col("partner_component"))
        return self._likely(pairs)

    def _likely(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by size and sketch, adding ``gap``, a lower bound on the fraction of differing shingles."""
        num, denom = self.similarity.threshold.as_integer_ratio()
        hamming = F.expr(
            " + ".join(
                f"bit_count(sketch[{i}] ^ partner_sketch[{i}])"
                for i in range(SKETCH_WORDS)
            )
        )
        size_sum = F.col("size").cast("long") + F.col("partner_size")
        may_match = self._sizes_fit() & (
            hamming.cast("long") * (denom + num) <= size_sum * (denom - num)
        )
        return (
            pairs.filter("node <> partner")
            .filter(may_match)
            .select(*PAIR_COLUMNS, (hamming / size_sum).alias("gap"))
        )

    def _open_probes(self, roots: DataFrame) -> tuple[DataFrame, Lookup]:
        """Return the probes whose posting list contains a larger component than their own.

        Also returns a lookup of the sketch and component of each node in ``seekers``. Candidate generation is
        symmetric, so only the node in the smaller component needs to probe. Members of a large cluster therefore
        stop probing as soon as they are connected.
        """
        component_sizes = Lookup.of(
            roots.groupBy("root").agg(F.count("*").alias("weight"))
        )
        nodes = self.seekers.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        nodes = component_sizes.join_onto(nodes, ["root"]).fillna({"weight": 0})
        components = nodes.select("node", F.struct("weight", "root").alias("component"))
        node_attrs = Lookup.of(_join_on_node(self.sketches, components))

        lists = stored(get_component_posting_lists(nodes))
        largest = Lookup.of(
            lists.filter("NOT is_probe")
            .groupBy("list")
            .agg(F.max("component").alias("largest"))
        )

        def filter_smaller_components(df: DataFrame) -> DataFrame:
            return largest.join_onto(df, ["list"]).filter("component < largest")

        active = Lookup.of(
            filter_smaller_components(lists.filter("is_probe"))
            .select("component")
            .distinct()
        )
        members = Lookup(
            active.join_onto(node_attrs.table.drop("sketch"), ["component"], "semi"),
            node_attrs.is_small,
        )
        return (
            stored(
                filter_smaller_components(_join_on_node(members, self.probes)).select(
                    self.probes.columns
                )
            ),
            node_attrs,
        )

    def _sizes_fit(self) -> Column:
        smaller, larger = (
            func("size", "partner_size").cast("long") for func in (F.least, F.greatest)
        )
        return (
            smaller * self.similarity.threshold.denominator
            >= larger * self.similarity.threshold.numerator
        )


def _rename_to_partner(df: DataFrame) -> DataFrame:
    renames = {
        name: f"partner_{name}" for name in df.columns if name not in ("list", "length")
    }
    return df.withColumnsRenamed(renames | {"node": "partner"})


def _join_on_node(node_attrs: Lookup, df: DataFrame) -> DataFrame:
    return node_attrs.join_onto(df, ["node"], "inner")


def _join_on_partner(node_attrs: Lookup, df: DataFrame) -> DataFrame:
    return Lookup(_rename_to_partner(node_attrs.table), node_attrs.is_small).join_onto(
        df, ["partner"], "inner"
    )


def _filter_probed_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    return Lookup.of(probes.select("list").distinct()).join_onto(
        postings, ["list"], "semi"
    )


def _links(verified: DataFrame) -> DataFrame:
    return verified.filter("is_link").select("node", F.col("partner").alias("root"))
