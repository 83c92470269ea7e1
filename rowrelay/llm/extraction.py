"""Main text extraction for web pages, using per-host boilerplate detection.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds the
long substrings repeated across distinct pages. Blocks covered by those are removed as the site's
template, while text unique to a page is kept. Markup heuristics handle the cases that repetition
cannot: reader comments, which are unique, and hosts with a single page.

A host too large for one suffix array is hash-partitioned into several groups. Each group selects
candidate windows of ``min_tokens`` tokens whose host-wide count could change one of its results.
Every group then computes page counts for the union of all candidates. The counts are summed by hash
and sent back to the groups, so the extracted text does not depend on the partitioning. Visible text
is shuffled once, in compressed form.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from rowrelay.functions.types import BIGINT, BINARY, STRING, schema_of
from rowrelay.llm.documents import apply_text_udf
from rowrelay.llm.html_blocks import ARTICLE, FURNITURE, PLAIN, Block, parse_blocks
from rowrelay.llm.suffix_array import compute_stream_support
from rowrelay.llm.window_counts import BloomFilter, WindowCounts, compute_window_hashes
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint_with_count

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MIN_GROUP_PAGES = 16
# A host's window counts are summed in shards, each holding about this many groups' worth of windows.
_GROUPS_PER_SHARD = 4
# Appended to every page's window hashes, so its total is the host's distinct page count.
_PAGE_COUNT_SENTINEL = np.zeros(1, np.uint64)
_EXTRACTED_SCHEMA = schema_of(
    text=STRING, n_chars=BIGINT, n_blocks=BIGINT, n_repeats_removed=BIGINT
)
_DIGESTS_SCHEMA = schema_of(its_host=STRING, its_group=BIGINT, digest=BINARY)
_CANDIDATE_WINDOWS_SCHEMA = schema_of(
    its_host=STRING, its_groups=BIGINT, place=BIGINT, word=BIGINT
)
_BLOOM_FILTERS_SCHEMA = schema_of(its_host=STRING, its_groups=BIGINT, sieve=BINARY)
_COUNTS_SCHEMA = schema_of(
    its_host=STRING, its_group=BIGINT, share=BIGINT, counts=BINARY
)

_Page = tuple[Block, ...]


@dataclass(frozen=True)
class ExtractionConfig:
    """Thresholds for classifying repeated blocks as boilerplate.

    Outside a page's content area, a block qualifies if most of it appears on just one other page.

    Attributes:
        min_tokens: Minimum length of a shared substring, in tokens.
        template_share: Fraction of the host's distinct pages that a block in the content area must
            appear on. The threshold is higher there because articles quote each other.
        min_template_pages: Minimum number of pages that such a block must also appear on.
        group_pages: Approximate maximum number of pages per suffix array.
        group_bytes: Approximate HTML bytes per group, so that large pages form smaller groups.
    """

    min_tokens: int = 8
    template_share: float = 0.75
    min_template_pages: int = 5
    group_pages: int = 256
    group_bytes: int = 8 << 20


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Extract each row's (``page_id``, ``url``, ``html``) main text as blocks joined by blank lines.

    Null or empty HTML produces empty text. Pages without a host are classified by markup alone.
    Duplicate pages, including duplicate rows, count once toward repetition and each keep their text.
    Empty input produces an empty result.

    Returns:
        ``page_id``, ``url``, ``text``, ``n_chars`` (text length), ``n_blocks`` (blocks on the page)
        and ``n_repeats_removed`` (removed blocks that also appear on other pages).
    """
    assigned_df = _assign_host_groups(pages, config)
    blocks = apply_text_udf(_parse_and_serialize_page, BINARY, "html").alias("blocks")

    def extract(group: pa.Table, totals: pa.Table) -> pa.Table:
        return _extract_group(group, _deserialize_window_counts(totals), config)

    parsed_df = assigned_df.select("host", "group", "groups", "page_id", "url", blocks)
    groups = parsed_df.groupBy("host", "group")
    totals = _count_host_windows(groups, config).groupBy("its_host", "its_group")
    schema = StructType(
        [pages.schema["page_id"], pages.schema["url"], *_EXTRACTED_SCHEMA]
    )
    return groups.cogroup(totals).applyInArrow(extract, schema)


def _assign_host_groups(pages: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Add each page's ``host`` and its ``group`` (hash bucket) within that host."""
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    fallback_host = concat(lit("/"), xxhash64("page_id", "html").cast("string"))
    pages = pages.select(
        "page_id", "url", "html", coalesce(host, fallback_host).alias("host")
    )
    html_bytes = "coalesce(sum(octet_length(html)), 0)"
    groups_by_size = f"least({html_bytes} DIV {config.group_bytes} + 1, count(*) DIV {_MIN_GROUP_PAGES})"
    num_groups = (
        f"greatest((count(*) - 1) DIV {config.group_pages} + 1, {groups_by_size})"
    )
    large_hosts, num_hosts = checkpoint_with_count(
        aggregate(pages, ["host"], groups=num_groups).where("groups > 1")
    )
    joined_df = lookup_join(pages, large_hosts, ["host"], "left", lookup_rows=num_hosts)
    return add_columns(
        joined_df, group="pmod(xxhash64(page_id, url), coalesce(groups, 1))"
    )


def _count_host_windows(groups: GroupedData, config: ExtractionConfig) -> DataFrame:
    """Return host-wide distinct page counts of the candidate windows for each group of a large host.

    A page duplicated across groups is counted only by the lowest-numbered group.
    """

    def find_candidates(group: pa.Table, owned_digests: pa.Table) -> pa.Table:
        return _find_candidate_windows(group, owned_digests, config)

    def count_windows(group: pa.Table, metadata: pa.Table) -> pa.Table:
        return _count_group_windows(group, metadata, config.min_tokens)

    def cogroup_with_pages(df: DataFrame) -> PandasCogroupedOps:
        return groups.cogroup(df.groupBy("its_host", "its_group"))

    digests = groups.applyInArrow(_compute_page_digests, _DIGESTS_SCHEMA)
    page_owners = aggregate(digests, ["its_host", "digest"], its_group="min(its_group)")
    candidates = cogroup_with_pages(page_owners).applyInArrow(
        find_candidates, _CANDIDATE_WINDOWS_SCHEMA
    )
    words = aggregate(
        candidates, ["its_host", "its_groups", "place"], word="bit_or(word)"
    )
    bloom_filters = words.groupBy("its_host").applyInArrow(
        _build_host_bloom_filter, _BLOOM_FILTERS_SCHEMA
    )
    explode_groups = "explode(sequence(0, its_groups - 1)) AS its_group"
    metadata = union_all(
        [page_owners, bloom_filters.selectExpr("its_host", explode_groups, "sieve")]
    )
    counts = cogroup_with_pages(metadata).applyInArrow(count_windows, _COUNTS_SCHEMA)
    return counts.groupBy("its_host", "share").applyInArrow(
        _merge_shard_counts, _COUNTS_SCHEMA
    )


def _compute_page_digests(group: pa.Table) -> pa.Table:
    host = group["host"][0].as_py()
    group_id = group["group"][0].as_py()
    pages = _distinct_pages_if_split(group)
    return _table(
        [(host, group_id, xxh3_128_digest(page)) for page in pages], _DIGESTS_SCHEMA
    )


def _find_candidate_windows(
    group: pa.Table, owned_digests: pa.Table, config: ExtractionConfig
) -> pa.Table:
    """Return the windows a group needs host-wide counts for, as the words of a Bloom filter.

    A window that reaches ``template_share`` across the host also reaches it among the pages owned
    by at least one group. Every template window is therefore a candidate, wherever it occurs.
    """
    if not (blobs := _distinct_pages_if_split(group)):
        return _table([], _CANDIDATE_WINDOWS_SCHEMA)
    pages = list(map(_deserialize_page, blobs))
    is_owned = _match_page_digests(blobs, owned_digests)
    windows = compute_window_hashes(*_encode_pages(pages), config.min_tokens)
    local = WindowCounts.of(windows, is_owned)
    is_frequent = local.counts >= max(1, int(config.template_share * sum(is_owned)))
    candidates = [_PAGE_COUNT_SENTINEL, local.hashes[is_frequent]]
    repeated = local.take(local.counts > 1)
    for page, hashes in zip(pages, windows, strict=True):
        is_repeated = repeated.look_up(hashes) > 0
        candidates += [
            hashes[span]
            for span in _ambiguous_window_slices(page, is_repeated, config.min_tokens)
        ]
    host = group["host"][0].as_py()
    num_groups = group["groups"][0].as_py()
    words = zip(*BloomFilter.of(np.concatenate(candidates)).words(), strict=True)
    return _table(
        [(host, num_groups, index, word) for index, word in words],
        _CANDIDATE_WINDOWS_SCHEMA,
    )


def _ambiguous_window_slices(
    page: _Page, is_repeated: np.ndarray, min_tokens: int
) -> Iterator[slice]:
    """Yield the windows overlapping blocks whose support matters even below the template threshold.

    Such support never matters in a marked article and always matters in other content. For the
    remaining blocks only repetition is reported, which is already known if they repeat in the group.
    """
    if not len(is_repeated):
        return
    is_covered = np.convolve(is_repeated, np.ones(min_tokens)) > 0
    content_mask, is_article = _find_content_blocks(page)
    for (start, end), is_content in zip(
        _block_token_spans(page), content_mask, strict=True
    ):
        if not (
            is_article if is_content else 2 * is_covered[start:end].sum() > end - start
        ):
            yield slice(max(start - min_tokens + 1, 0), end)


def _build_host_bloom_filter(words: pa.Table) -> pa.Table:
    host = words["its_host"][0].as_py()
    num_groups = words["its_groups"][0].as_py()
    bloom_filter = BloomFilter.of_words(
        words["place"].to_numpy(), words["word"].to_numpy()
    )
    return _table([(host, num_groups, bloom_filter.packed())], _BLOOM_FILTERS_SCHEMA)


def _count_group_windows(
    group: pa.Table, metadata: pa.Table, min_tokens: int
) -> pa.Table:
    """Count the group's owned pages for each window that passes the Bloom filter, split by shard."""
    if not (blobs := _distinct_pages_if_split(group)):
        return _table([], _COUNTS_SCHEMA)
    host, group_id, num_groups = (
        group[name][0].as_py() for name in ("host", "group", "groups")
    )
    bloom_filter = BloomFilter.unpacked(metadata["sieve"].drop_null()[0].as_py())
    windows = compute_window_hashes(
        *_encode_pages(list(map(_deserialize_page, blobs))), min_tokens
    )
    candidates = [
        bloom_filter.passed(np.append(hashes, _PAGE_COUNT_SENTINEL))
        for hashes in windows
    ]
    counts = WindowCounts.of(candidates, _match_page_digests(blobs, metadata))
    shards = counts.split(num_groups // _GROUPS_PER_SHARD + 1)
    return _table(
        [(host, group_id, shard_id, part.packed()) for shard_id, part in shards],
        _COUNTS_SCHEMA,
    )


def _merge_shard_counts(share: pa.Table) -> pa.Table:
    """Sum a shard's counts and return repeated windows' totals to groups with a lower local count."""
    host = share["its_host"][0].as_py()
    shard_id = share["share"][0].as_py()
    partial_counts = _deserialize_window_counts(share)
    rows = []
    total = WindowCounts.total(partial_counts)
    repeated = total.take(total.counts > 1)
    for group_id, local in zip(
        share["its_group"].to_pylist(), partial_counts, strict=True
    ):
        host_counts = WindowCounts(local.hashes, repeated.look_up(local.hashes))
        if (exceeds_local := host_counts.counts > local.counts).any():
            rows.append(
                (host, group_id, shard_id, host_counts.take(exceeds_local).packed())
            )
    return _table(rows, _COUNTS_SCHEMA)


def _distinct_pages_if_split(group: pa.Table) -> list[bytes]:
    """Return the group's distinct non-empty serialized pages, or ``[]`` if its host is not split."""
    if not group.num_rows or not group["groups"][0].is_valid:
        return []
    return list(set(group["blocks"].to_pylist()) - {_parse_and_serialize_page(b"")})


def _match_page_digests(blobs: list[bytes], rows: pa.Table) -> list[bool]:
    digests = set(rows["digest"].to_pylist())
    return [xxh3_128_digest(blob) in digests for blob in blobs]


def _deserialize_window_counts(rows: pa.Table) -> list[WindowCounts]:
    return list(map(WindowCounts.unpacked, rows["counts"].to_pylist()))


def _table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _parse_and_serialize_page(html: bytes) -> bytes:
    return zstandard.compress(
        json.dumps(parse_blocks(html.decode()), ensure_ascii=False).encode()
    )


def _deserialize_page(blob: bytes) -> _Page:
    return tuple(map(Block._make, json.loads(zstandard.decompress(blob))))


def _extract_group(
    group: pa.Table, totals: list[WindowCounts], config: ExtractionConfig
) -> pa.Table:
    blobs = group["blocks"].to_pylist()
    distinct_pages = {
        blob: page for blob in dict.fromkeys(blobs) if (page := _deserialize_page(blob))
    }
    host_counts = WindowCounts.total(totals) if totals else None
    num_host_pages = max(
        len(distinct_pages),
        host_counts.look_up(_PAGE_COUNT_SENTINEL)[0] if totals else 0,
    )
    template_threshold = max(
        config.min_template_pages, config.template_share * num_host_pages
    )
    results = {_parse_and_serialize_page(b""): ("", 0, 0, 0)}
    all_supports = _compute_block_supports(
        list(distinct_pages.values()), host_counts, config.min_tokens
    )
    for (blob, page), supports in zip(
        distinct_pages.items(), all_supports, strict=True
    ):
        keep_mask = _select_main_blocks(page, supports, template_threshold)
        text = "\n\n".join(
            block.text for block, keep in zip(page, keep_mask, strict=True) if keep
        )
        results[blob] = (
            text,
            len(text),
            len(page),
            int(np.sum(~keep_mask & (supports > 1))),
        )
    columns = zip(*map(results.get, blobs), strict=True)
    extracted = dict(zip(_EXTRACTED_SCHEMA.names, map(pa.array, columns), strict=True))
    return pa.table({"page_id": group["page_id"], "url": group["url"], **extracted})


def _compute_block_supports(
    pages: list[_Page], host_counts: WindowCounts | None, min_tokens: int
) -> list[np.ndarray]:
    """Return each block's support per page: the page count reached by more than half of its words."""
    if not pages:
        return []
    streams, vocabulary = _encode_pages(pages)
    windows = (
        []
        if host_counts is None
        else compute_window_hashes(streams, vocabulary, min_tokens)
    )
    supports = compute_stream_support(
        streams, min_tokens, [host_counts.look_up(hashes) for hashes in windows]
    )
    return [
        np.array(
            [
                np.sort(support[start:end])[(end - start - 1) // 2]
                for start, end in spans
            ]
        )
        for support, spans in zip(supports, map(_block_token_spans, pages), strict=True)
    ]


def _encode_pages(pages: list[_Page]) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode tags and words, returning each page's token ids and the vocabulary."""
    texts = [
        " ".join(f"{block.markup} {block.text}" for block in page).lstrip()
        for page in pages
    ]
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.split(token_ids, tokens.offsets.to_numpy()[1:-1]), vocabulary


def _block_token_spans(page: _Page) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each block's words in the page's token stream."""
    end = 0
    for block in page:
        start = end + len(block.markup.split())
        end = start + block.text.count(" ") + 1
        yield start, end


def _find_content_blocks(page: _Page) -> tuple[np.ndarray, bool]:
    """Return a mask of candidate content blocks based on markup, and whether they are an article."""
    _, _, zones, _, is_links = zip(*page, strict=True)
    zones = np.array(zones)
    content_zone = zones[zones != FURNITURE].max(initial=PLAIN)
    is_article = content_zone == ARTICLE
    return (zones == content_zone) & (is_article | ~np.array(is_links)), is_article


def _select_main_blocks(
    page: _Page, supports: np.ndarray, template_threshold: float
) -> np.ndarray:
    """Return a mask of the blocks that make up a page's main text.

    The content area is the marked article, if there is one. Otherwise it is the container with the
    most page-specific text, plus every other container that has a unique block.
    """
    containers = np.array([block.container for block in page])
    sizes = np.array([len(block.text) for block in page])
    (is_content, is_article), is_page_specific = (
        _find_content_blocks(page),
        supports < template_threshold,
    )
    if not is_article:
        main_container = np.bincount(containers, is_content * sizes / supports).argmax()
        is_content &= np.isin(
            containers, [main_container, *containers[is_content & (supports == 1)]]
        )
    # Content mostly shared with all other pages indicates a near duplicate rather than a template.
    is_near_duplicate = (
        2 * sizes[is_content & is_page_specific].sum() <= sizes[is_content].sum()
    )
    if is_near_duplicate and (is_article or (is_content & is_page_specific).any()):
        return is_content
    return is_content & is_page_specific
