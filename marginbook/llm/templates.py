"""Extract the main text of web pages by inferring each host's template.

Implements Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003.
A token's occurrence vector holds its count on each page of a host. Tokens emitted by the same
template fragment share a vector, so large, frequent equivalence classes of tokens are treated as
part of the template, provided that they are consistently ordered and properly nested. The content
between template tokens is data.

Vectors are never materialized. An order-independent hash of each is aggregated instead, so all of
a host's pages contribute without having to be in the same partition.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from marginbook.llm.markup import Page
from marginbook.llm.nesting import MIN_TOKENS, PageTemplate, Slot, Template, TokenClass
from marginbook.llm.rows import column, wrap_rows_in_struct
from marginbook.llm.slots import extract_article_text
from marginbook.llm.words import make_text_udf
from marginbook.operators.joins import lookup_join
from marginbook.sources.scratch import interim_tables, materialize, releasing_shuffles

# Minimum number and fraction of a host's pages on which a class must occur to be frequent.
MIN_PAGES = 2
MIN_PAGE_SHARE = 0.1
# Minimum fraction of its pages on which a class must be ordered and properly nested; allows for malformed pages.
MIN_AGREEMENT = 0.9
HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
INT64_LIST_TYPE = pa.list_(pa.int64())
PAGE_TOKENS_TYPE = pa.struct(
    {
        "tokens": INT64_LIST_TYPE,
        "prose": INT64_LIST_TYPE,
        "distinct": INT64_LIST_TYPE,
        "occurrences": INT64_LIST_TYPE,
    }
)
CLASS_MATCH_TYPE = pa.struct(
    {
        "class_id": pa.int64(),
        "pages": pa.int64(),
        "tokens": INT64_LIST_TYPE,
        "parent_id": pa.int64(),
        "parent_slot": pa.int32(),
        "prose": INT64_LIST_TYPE,
        "is_first": pa.bool_(),
    }
)
NODE_KEYS = ["host", "class_id", "pages", "parent_id", "parent_slot"]

Converted = TypeVar("Converted")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
    result_column: str = "text",
) -> DataFrame:
    """Add a column with each row's article text, extracted from the full page as a single line.

    Character references are decoded, whitespace is collapsed, and blocks are concatenated in page
    order. Invalid UTF-8 bytes are replaced with U+FFFD. If ``templates`` is not provided, it is
    inferred from ``pages``.

    Null pages, empty pages and pages with no article produce an empty string. Long pages are not
    truncated; time and memory are linear in page size. Ties between candidate article containers go
    to the first. Pages without a host are grouped together, and a page whose host has no template
    falls back to its own markup. Duplicate rows and other columns are preserved, except that an
    existing ``result_column`` is replaced. Empty input returns an empty DataFrame.
    """
    if templates is None:
        templates = infer_templates(pages, url_column, html_column)
    host_templates = _group_by_host(
        templates, "class_id", "pages", "tokens", "parent_id", "parent_slot"
    )
    joined = lookup_join(
        wrap_rows_in_struct(pages, host=_extract_host(url_column)),
        materialize(host_templates),
        ["host"],
    )
    text = make_text_udf(_extract_article_texts, "string")(
        make_valid_utf8(col("row")[html_column]), "host", "template"
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() != result_column.lower()
    )
    return joined.select(*passthrough_columns, text.alias(result_column))


def infer_templates(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer each host's template as a tree of valid equivalence classes.

    Returns one row per class and frequent location. The location is after token ``parent_slot``
    (1-based) of class ``parent_id``, or the root if both are null. Each row also has the ``host``,
    ``class_id``, the number of ``pages`` containing the class, and its ``tokens`` in page order,
    each with the average ``prose`` length of the following slot. Pages are deduplicated per host.
    """
    parsed = make_text_udf(_tokenize_pages, from_arrow_type(PAGE_TOKENS_TYPE).toDDL())(
        make_valid_utf8(column(html_column))
    )
    tokenized = pages.select(
        _extract_host(url_column), xxhash64(column(html_column)), parsed
    ).toDF("host", "page", "parsed")
    with interim_tables(pages.sparkSession) as store, releasing_shuffles(
        pages.sparkSession
    ):
        tokenized = store(
            tokenized.dropDuplicates(["host", "page"]).select(
                "host", "page", "parsed.*"
            )
        )
        candidates = store(
            _group_by_host(
                _find_equivalence_classes(tokenized), "vector", "pages", "tokens"
            )
        )
        match_classes_udf = arrow_udf(
            _match_batch_classes, from_arrow_type(pa.list_(CLASS_MATCH_TYPE))
        )
        matches = lookup_join(tokenized, candidates, ["host"], "inner").select(
            "host", inline(match_classes_udf("tokens", "prose", "host", "template"))
        )
        exploded_slots = matches.select(
            *NODE_KEYS, "is_first", posexplode(arrays_zip("tokens", "prose"))
        )
        slot_stats = exploded_slots.groupBy(
            *NODE_KEYS, "pos", col("col.tokens").alias("token")
        ).agg(
            count("*").alias("here"),
            count_if("is_first").alias("first_here"),
            avg("col.prose").alias("prose"),
        )
        sorted_slots = array_sort(
            collect_list(struct("pos", struct("token", "prose").alias("slot")))
        )["slot"]
        nodes = store(
            slot_stats.groupBy(*NODE_KEYS, "here", "first_here").agg(
                sorted_slots.alias("tokens")
            )
        )
        agreement_counts = nodes.groupBy("host", "class_id").agg(
            F.sum("first_here").alias("agreeing")
        )
        valid_nodes = nodes.join(agreement_counts, ["host", "class_id"]).where(
            col("agreeing") >= MIN_AGREEMENT * col("pages")
        )
        return materialize(
            valid_nodes.where(col("here") >= MIN_PAGE_SHARE * col("pages")).select(
                *NODE_KEYS, "tokens"
            )
        )


def _extract_host(url_column: str) -> Column:
    return coalesce(lower(regexp_extract(column(url_column), HOST_PATTERN, 1)), lit(""))


def _find_equivalence_classes(tokenized: DataFrame) -> DataFrame:
    """Find large, frequent sets of ``tokens`` with the same occurrence vector. ``vector`` holds its hash."""
    vectors = (
        tokenized.select("host", "page", inline(arrays_zip("distinct", "occurrences")))
        .groupBy("host", col("distinct").alias("token"))
        .agg(
            bit_xor(xxhash64("page", "occurrences")).alias("vector"),
            count("*").alias("pages"),
        )
    )
    host_page_counts = tokenized.groupBy("host").agg(count("*").alias("host_pages"))
    frequent_tokens = lookup_join(
        vectors.where(col("pages") >= MIN_PAGES), host_page_counts, ["host"]
    ).where(col("pages") >= MIN_PAGE_SHARE * col("host_pages"))
    classes = frequent_tokens.groupBy("host", "vector", "pages").agg(
        collect_list("token").alias("tokens")
    )
    return classes.where(size("tokens") >= MIN_TOKENS)


def _group_by_host(classes: DataFrame, *columns: str) -> DataFrame:
    """Collect classes into one row per host.

    All tokens are frequent, so their number is bounded by a multiple of the host's average tokens per page.
    """
    return classes.groupBy("host").agg(collect_list(struct(*columns)).alias("template"))


def _convert_templates_cached(
    hosts: pa.Array, templates: pa.Array, convert: Callable[[list[dict]], Converted]
) -> Iterator[Converted]:
    cache: dict[str, Converted] = {}
    for row_index, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = convert(templates[row_index].as_py() or [])
        yield cache[host]


def _tokenize_pages(htmls: pa.Array) -> pa.Array:
    parsed = []
    for page in (Page(html or "") for html in htmls.to_pylist()):
        prose_lengths = [0] * len(page.tokens)
        token_counts = Counter(page.tokens)
        for block in page.blocks:
            prose_lengths[block.place] = block.prose
        parsed.append(
            (
                page.tokens,
                prose_lengths,
                list(token_counts),
                list(token_counts.values()),
            )
        )
    return pa.array(parsed, PAGE_TOKENS_TYPE)


def _match_batch_classes(
    sequences: pa.Array, proses: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    def index_by_token(classes: list[dict]) -> dict[int, tuple[int, int]]:
        return {
            token: (token_class["vector"], token_class["pages"])
            for token_class in classes
            for token in token_class["tokens"]
        }

    pages = zip(
        sequences, proses, _convert_templates_cached(hosts, templates, index_by_token)
    )
    matches = [
        _match_page_classes(
            *(array.values.to_numpy().tolist() for array in arrays), candidates
        )
        for *arrays, candidates in pages
    ]
    return pa.array(matches, pa.list_(CLASS_MATCH_TYPE))


def _match_page_classes(
    tokens: list[int], prose_lengths: list[int], candidates: dict[int, tuple[int, int]]
) -> list[tuple]:
    """Return one match per valid class and location on a page, with the prose length of each slot."""
    template = PageTemplate(tokens, candidates)
    prose_by_slot = Counter()
    class_by_first_slot = {}
    for token, prose_length, (slot, is_template_token) in zip(
        tokens, prose_lengths, template.match(tokens)
    ):
        if is_template_token and slot.position == 1:
            class_by_first_slot[slot] = template.class_of(token)
        elif prose_length and not is_template_token:
            prose_by_slot[slot] += prose_length
    matches, seen_class_ids = [], set()
    for (class_id, _, *parent), token_class in class_by_first_slot.items():
        slot_lengths = [
            prose_by_slot.get((class_id, position, *parent))
            for position in range(1, len(token_class.tokens) + 1)
        ]
        matches.append(
            (*token_class, *parent, slot_lengths, class_id not in seen_class_ids)
        )
        seen_class_ids.add(class_id)
    return matches


def _build_nested_template(nodes: list[dict]) -> Template:
    classes, avg_prose_by_slot = {}, {}
    for class_id, page_count, tokens, *parent in (node.values() for node in nodes):
        classes[class_id] = TokenClass(
            class_id, page_count, [slot["token"] for slot in tokens]
        )
        avg_prose_by_slot |= {
            Slot(class_id, position, *parent): slot["prose"]
            for position, slot in enumerate(tokens, 1)
        }
    return Template(classes.values(), avg_prose_by_slot)


def _extract_article_texts(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    pages = zip(
        htmls.to_pylist(),
        _convert_templates_cached(hosts, templates, _build_nested_template),
    )
    return pa.array(
        [extract_article_text(Page(html or ""), template) for html, template in pages],
        pa.string(),
    )
