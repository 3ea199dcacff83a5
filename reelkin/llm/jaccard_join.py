"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: sets that meet the threshold must share one of their rarest shingles
(the prefix). To avoid generating all pairs within duplicate clusters, it works on three levels:

- A *node* represents identical texts, plus linked texts that differ only in unique shingles.
- A *block* holds a bounded number of nodes with the same MinHash, which are mostly near-duplicates.
- A *tile* is one block, or two that share a prefix shingle. Each node pair belongs to at most one
  tile, where it is filtered and verified. A tile outputs link counts and a spanning forest.

In a large cluster, nodes linked to the most representative member, the *hub*, are already known to
be connected. Unless link counts are requested, they are compared only with nodes outside that hub.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.arrays import sizes_to_offsets
from reelkin.llm.corpus import (
    fingerprint,
    select_id_and_text,
    join_narrow,
    deduplicate_by_key,
    unused_column_prefix,
    sanitized_text,
)
from reelkin.llm.overlap_filters import OrderedSets, label_components
from reelkin.llm.shingle_sets import build_shingle_sets
from reelkin.operators.graph import connected_components
from reelkin.operators.joins import skew_join, lookup
from reelkin.session import materialize_as_table

BLOCK_NODES = 256
BLOCK_TOKENS = 1 << 16

_NODE_TYPE = "struct<first_id: long, node_key: binary>"


def jaccard_join(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Full texts are tokenized on ASCII whitespace with A-Z lowercased, and a text shorter than
    ``shingle_words`` becomes a single shingle. Two documents are linked if their Jaccard similarity
    is at least ``percent``. ``component_id`` is the lowest ``doc_id`` in the connected component.
    ``count_links`` adds ``n_links``, at a cost quadratic in the size of the largest cluster of
    distinct near-duplicates.

    A text that is null or has no words has an empty set and no links. Each row is a separate
    document, so duplicate rows link to each other. Rows with a null ``doc_id`` are dropped, other
    columns are ignored, and empty input produces an empty result.
    """
    components = _compute_components(docs, percent, shingle_words, count_links).drop(
        "text_key"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each :func:`jaccard_join` component, unchanged.

    Rows with the same ID and text are deduplicated. Rows with a null ``doc_id`` are never compared
    and texts with no words have no links, so both are retained.
    """

    def row_key(text_key: Column) -> Column:
        return fingerprint(
            F.concat_ws(":", F.col("doc_id").cast("long"), F.hex(text_key))
        )

    key_col = unused_column_prefix(docs)
    keyed = docs.withColumn(key_col, row_key(fingerprint(sanitized_text())))
    components = _compute_components(docs, percent, shingle_words, count_links=False)
    is_first = (F.col("doc_id") == F.col("component_id")).alias("is_first")
    keys = materialize_as_table(
        components.select(row_key(F.col("text_key")).alias(key_col), is_first)
    )
    retained = join_narrow(
        keyed, keys.filter("not is_first").select(key_col).distinct(), key_col, "anti"
    )

    # Deduplicating rows costs two more scans of the text, so check the keys for duplicates first.
    retained_keys = (
        keys.filter("is_first")
        .select(key_col)
        .union(keyed.filter("doc_id IS NULL").select(key_col))
    )
    duplicate_keys = retained_keys.groupBy(key_col).count().filter("count > 1")
    return (
        retained
        if duplicate_keys.isEmpty()
        else deduplicate_by_key(retained, F.col(key_col))
    ).drop(key_col)


def _compute_components(
    docs: DataFrame, percent: int, shingle_words: int, count_links: bool
) -> DataFrame:
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word."
        )
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    text_key = fingerprint(F.col("text"))
    num_bytes = F.octet_length("text")
    doc_keys = texts.select(
        "doc_id", text_key.alias("text_key"), num_bytes.alias("bytes")
    )
    doc_keys = materialize_as_table(doc_keys)
    text_bytes = doc_keys.agg(F.sum("bytes")).first()[0] or 0

    sets = build_shingle_sets(texts, text_bytes, shingle_words, percent)
    sets = materialize_as_table(
        sets.withColumns({"node_key": _node_key(percent), "cell": _minhash_cell_key()})
    )
    candidates = sets.filter("prefix > 0").withColumn(
        "hub", F.lit(None).cast(_NODE_TYPE)
    )
    if not count_links:
        candidates = _with_hubs(candidates, percent)
    linked_nodes = _link_nodes(materialize_as_table(_build_blocks(candidates)), percent)

    text_components = lookup(sets.drop("tokens"), linked_nodes, "node_key")
    has_words = F.col("size") > 0
    component_id = F.when(has_words, F.coalesce("component_id", "first_id"))
    n_links = F.when(has_words, F.coalesce("n_links", F.col("copies") - 1))
    return lookup(doc_keys, text_components, "text_key").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.otherwise(F.col("doc_id")).alias("component_id"),
        n_links.otherwise(0).alias("n_links"),
        "text_key",
    )


def _node_key(percent: int) -> Column:
    """Return a key that merges linked texts with equal size and shared tokens (same neighbors)."""
    num_shared = F.size("tokens").cast("long")
    signature = fingerprint(F.to_json(F.struct("size", "tokens")))
    meets_threshold = (num_shared > 0) & (
        100 * num_shared >= percent * (2 * F.col("size") - num_shared)
    )
    return F.when(meets_threshold, signature).otherwise(F.col("text_key"))


def _minhash_cell_key() -> Column:
    """Return the MinHash of the frequent (suffix) shingles, which near-duplicates usually share."""
    suffix = F.slice("tokens", F.greatest("prefix", F.lit(1)), F.size("tokens"))
    return F.array_min(F.transform(suffix, lambda token: F.xxhash64(token)))


def _find_skewed_cells(sets: DataFrame) -> DataFrame:
    """Return the cells too large for one block and the number of ``parts`` to split each into."""
    num_nodes = F.count_distinct("node_key")
    num_parts = F.ceil(
        num_nodes * F.greatest(F.lit(1 / BLOCK_NODES), F.max("size") / BLOCK_TOKENS)
    )
    return sets.groupBy("cell").agg(num_parts.alias("parts")).filter("parts > 1")


def _with_hubs(sets: DataFrame, percent: int) -> DataFrame:
    """Assign a ``hub`` to each set that links to its cell's candidate hub.

    Each skewed cell uses its most representative set as a candidate. A cluster can span several
    cells because some near-duplicates lack the MinHash shingle, so a candidate also applies to the
    cells of all its other shingles. The candidate from the largest cell takes precedence.
    """
    score = F.struct(
        F.size("tokens") / F.col("size"), F.get("tokens", 0), -F.col("first_id")
    )
    scored = sets.select("cell", F.struct(score, "text_key").alias("merit"))
    hubs = scored.groupBy("cell").agg(F.max("merit")["text_key"].alias("text_key"))
    hubs = hubs.join(_find_skewed_cells(sets), "cell").drop("cell")
    hub_struct = F.struct(
        F.struct("first_id", "node_key").alias("node"), "size", "tokens"
    )
    hubs = join_narrow(sets, hubs, "text_key", "inner")
    hubs = materialize_as_table(
        hubs.select("parts", "text_key", hub_struct.alias("other"))
    )

    candidates = hubs.select(
        "parts", "text_key", F.explode("other.tokens").alias("token")
    )
    best_hub_key = F.max(F.struct("parts", "text_key"))["text_key"].alias("text_key")
    candidates = candidates.groupBy(F.xxhash64("token").alias("cell")).agg(best_hub_key)
    candidates = candidates.join(sets.select("cell").distinct(), "cell", "semi")
    cell_hubs = candidates.join(hubs, "text_key").select("cell", "other")

    overlap = F.size(F.array_intersect("tokens", "other.tokens")).cast("long")
    meets_threshold = 100 * overlap >= percent * (
        F.col("size") + F.col("other.size") - overlap
    )
    joined = lookup(sets, materialize_as_table(cell_hubs), "cell")
    return joined.withColumn("hub", F.when(meets_threshold, F.col("other.node"))).drop(
        "other"
    )


def _build_blocks(sets: DataFrame) -> DataFrame:
    """Group nodes by cell, hub and log2 size bucket into size-bounded blocks, one per row.

    ``party`` is the pairing key: the hub's hash if the block has a hub, otherwise the block ID.
    """
    sets = sets.withColumn("cell", F.xxhash64("cell", "hub", F.floor(F.log2("size"))))
    nodes = sets.groupBy("node_key", "cell", "hub", "size", "prefix").agg(
        F.struct(F.min("first_id").alias("first_id"), "node_key").alias("node"),
        F.sum("copies").alias("copies"),
        F.first("tokens").alias("tokens"),
    )
    block_id = F.xxhash64("cell", F.pmod(F.xxhash64("node_key"), "parts")).alias(
        "block"
    )
    member = F.struct("node", "copies", "size", "prefix", "tokens")
    prefixes = F.flatten(F.collect_list(F.slice("tokens", 1, F.col("prefix"))))
    pairing_key = F.when(F.col("hub").isNull(), F.col("block")).otherwise(
        F.xxhash64("hub")
    )
    return (
        join_narrow(nodes, _find_skewed_cells(sets), "cell", "left")
        .groupBy(block_id, "hub")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.array_distinct(prefixes).alias("prefixes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        .withColumn("party", pairing_key)
    )


def _tiles(blocks: DataFrame, percent: int) -> DataFrame:
    """Return each tile's ``members`` and the number that come from a second block (``guests``)."""
    prefix_index = blocks.withColumn("token", F.explode("prefixes")).groupBy(
        "token", "party"
    )
    size_bounds = F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    prefix_index = materialize_as_table(
        prefix_index.agg(F.struct("party", *size_bounds).alias("side")).drop("party")
    )
    pairs = (
        skew_join(
            prefix_index.toDF("token", "host"),
            prefix_index.toDF("token", "guest"),
            "token",
        )
        .filter("host.party < guest.party")
        .filter(100 * F.col("host.largest") >= percent * F.col("guest.smallest"))
        .filter(100 * F.col("guest.largest") >= percent * F.col("host.smallest"))
        .select(F.col("host.party").alias("host"), F.col("guest.party").alias("guest"))
        .distinct()
    )
    members = blocks.select("party", "members")
    cross_block = pairs.join(members.toDF("guest", "visitors"), "guest")
    cross_block = cross_block.join(members.toDF("host", "members"), "host")
    cross_block = cross_block.select(
        F.concat("visitors", "members"), F.size("visitors")
    )
    within_block = blocks.filter("hub IS NULL AND size(members) > 1")
    return within_block.select("members", F.lit(0).alias("guests")).union(cross_block)


def _link_nodes(blocks: DataFrame, percent: int) -> DataFrame:
    """Return the ``component_id`` and ``n_links`` of the documents each ``node_key`` represents."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_tiles(batch, percent) for batch in batches)

    matches = _tiles(blocks, percent).mapInArrow(
        verify_batches, f"node {_NODE_TYPE}, links long, root {_NODE_TYPE}"
    )
    matches = materialize_as_table(matches)
    nodes = blocks.select("hub", F.inline("members"))
    edges = (
        matches.select("node", "root")
        .union(nodes.select("node", "hub"))
        .filter("node != root")
    )
    edges = edges.select(F.least("node", "root"), F.greatest("node", "root"))
    components = connected_components(edges.toDF("low", "high"))

    link_counts = matches.select("node", "links").union(
        nodes.select("node", F.col("copies") - 1)
    )
    link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    component_id = F.coalesce("component", "node")["first_id"].alias("component_id")
    return link_counts.join(components, "node", "left").select(
        "node.node_key", component_id, "n_links"
    )


def _verify_tiles(tiles: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Return the link count and tile-local component root of each linked tile member."""
    nodes, copies, sizes, prefix_lengths, tokens = tiles["members"].flatten().flatten()
    copies = copies.to_numpy()
    sizes = sizes.to_numpy()
    prefix_lengths = prefix_lengths.to_numpy()
    token_counts = pc.list_value_length(tokens).to_numpy()
    tokens = tokens.flatten().to_numpy()
    token_offsets = sizes_to_offsets(token_counts)
    tile_offsets = sizes_to_offsets(pc.list_value_length(tiles["members"]).to_numpy())

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start, end, num_left in zip(
        tile_offsets, tile_offsets[1:], tiles["guests"].to_numpy()
    ):
        tile, num_members = slice(start, end), end - start
        tile_tokens = tokens[token_offsets[start] : token_offsets[end]]
        a, b = np.triu_indices(num_members, 1)
        if num_left:
            a, b = np.mgrid[:num_left, num_left:num_members].reshape(2, -1)
        a, b = OrderedSets(
            sizes[tile], prefix_lengths[tile], token_counts[tile], tile_tokens
        ).links(a, b, percent)
        np.add.at(link_counts[tile], a, copies[tile][b])
        np.add.at(link_counts[tile], b, copies[tile][a])
        roots[tile] = start + label_components(num_members, a, b)
    result = pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
    )
    return result.filter(link_counts > 0)
