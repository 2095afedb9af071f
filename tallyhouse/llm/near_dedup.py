"""Near-duplicate document detection with MinHash LSH.

A single pass computes a shingle-set digest and the signature band hashes for every document.
Identical sets collapse into one equivalence class, so exact duplicates add no further cost. Classes
that share a band are compared along star-graph edges (see `candidates`), always using their full
shingle sets. Only the texts of these candidates are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, first, to_json, xxhash64
from xxhash import xxh3_128_digest

from tallyhouse.llm import minhash
from tallyhouse.llm.batches import Columns, map_batches, map_partitions
from tallyhouse.llm.candidates import find_connected_components
from tallyhouse.llm.corpus import (
    KEY_TYPE,
    Materializer,
    select_keyed_rows,
    select_keyed_texts,
    bloom_prefilter,
    scratch_tables,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.sources.workspace import materialize

_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `min_percent`. With the default bands, the false negative probability is 3e-6 for a
    pair at exactly 80% similarity and below 1e-8 at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows_per_band: int = 5


class _TileEntry(NamedTuple):
    tile: int
    probe: bool
    group: dict
    shingles: np.ndarray


def find_near_duplicate_groups(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `root`, the minimum key in its connected component.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    counts as one shingle, long texts are not truncated, and null or blank texts are never linked.
    Duplicate rows are all returned with the same key. Null ids are linked normally but sort last,
    and ties on id are broken by a hash of the text. Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as store:
        schema = f"key {KEY_TYPE}, n_shingles long, digest binary, bands array<long>"
        signatures = store(
            map_batches(select_keyed_texts(docs), partial(_sign, resemblance), schema)
        )
        classes = store(
            signatures.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("key").alias("node"), first("bands").alias("bands"))
        )
        bucket_entries = classes.select("node", explode("bands").alias("bucket"))
        components = find_connected_components(
            bucket_entries,
            partial(_verify_candidate_pairs, docs, resemblance, store),
            store,
        )
        assignments = signatures.join(classes, "digest", "left").join(
            components, "node", "left"
        )
        root = coalesce("root", "node", "key").alias("root")
        return materialize(assignments.select("key", "n_shingles", root))


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the root row of each group from `find_near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated, using a hash of the other columns as the
    tiebreaker.
    """
    duplicates = find_near_duplicate_groups(docs, resemblance).filter(
        col("key") != col("root")
    )
    metadata_json = to_json(col("row").dropFields("text"))
    unique_rows = top_n_per_key(
        select_keyed_rows(docs), ["key"], [xxhash64(metadata_json)]
    )
    return unique_rows.join(duplicates, "key", "left_anti").select("row.*")


def _sign(resemblance: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    n_bands = resemblance.bands
    shingle_sets = list(minhash.shingle_sets(batch["text"], resemblance.shingle_words))
    signatures = np.array(
        [
            minhash.compute_signature(s, n_bands * resemblance.rows_per_band)
            for s in shingle_sets
        ]
    )
    bands = minhash.band_hashes(signatures, n_bands).ravel()
    return {
        "key": batch["key"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "bands": pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, n_bands), bands),
    }


def _verify_candidate_pairs(
    docs: DataFrame,
    resemblance: SimilarityConfig,
    store: Materializer,
    tiles: DataFrame,
) -> DataFrame:
    def iter_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        shingle_sets = minhash.shingle_sets(batch["text"], resemblance.shingle_words)
        return map(
            _TileEntry,
            *(batch[name].to_pylist() for name in ("tile", "probe", "group")),
            shingle_sets,
        )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        by_tile = groupby(
            (entry for batch in batches for entry in iter_entries(batch)),
            attrgetter("tile"),
        )
        links = (
            link
            for _, tile in by_tile
            for link in _find_spanning_links(tile, resemblance.min_percent)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield dict(zip(("one", "other"), map(list, zip(*link_batch))))

    texts = bloom_prefilter(
        select_keyed_texts(docs).toDF("node", "text"), tiles, "node"
    )
    tiles_with_text = tiles.join(
        store(top_n_per_key(texts, ["node"], ["node"])), "node"
    )
    ordered = tiles_with_text.repartition("tile").sortWithinPartitions(
        "tile", desc("probe")
    )
    rows = ordered.select("tile", "probe", "group", "text")
    return map_partitions(rows, verify_partition, f"one {KEY_TYPE}, other {KEY_TYPE}")


def _find_spanning_links(
    tile: Iterable[_TileEntry], min_percent: int
) -> Iterator[tuple[dict, dict]]:
    """Yield a spanning forest of a tile's similar sets, so links never outnumber its rows."""
    sides = groupby(tile, attrgetter("probe"))
    has_probes, entries = next(sides)
    if not has_probes:
        return
    probes = list(entries)
    index = minhash.OverlapIndex([probe.shingles for probe in probes])
    component_labels = np.arange(len(probes))
    for candidate in next(sides, (False, ()))[1]:
        intersection_sizes = index.intersection_sizes(candidate.shingles)
        union_sizes = index.sizes + len(candidate.shingles) - intersection_sizes
        matches = np.flatnonzero(100 * intersection_sizes >= min_percent * union_sizes)
        labels, first_indices = np.unique(component_labels[matches], return_index=True)
        yield from ((probes[i].group, candidate.group) for i in matches[first_indices])
        if len(labels) > 1:
            component_labels[np.isin(component_labels, labels)] = labels[0]
