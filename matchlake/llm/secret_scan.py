"""Finding and masking credentials using only built-in Spark functions.

Each rule's regex is converted to a trigram query, and the regex runs only on the documents that
match that query in the index. A rule with no required trigrams runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.expressions import bind_once, running_totals
from matchlake.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    search,
    min_match_length,
)
from matchlake.operators.joins import lookup_join

MASK = "[SECRET]"

_SECRETS_SCHEMA = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class Rule:
    """Detects one ``kind`` of secret with a regex ``pattern`` valid in both Java and Python.

    Matches are leftmost and non-overlapping. The secret is the whole match or the capture ``group``,
    which must be at the end of the match. Secrets shorter than ``min_length`` are dropped. With
    ``whole_match``, the reported span covers the entire match, such as the name before a value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self):
        if not min_match_length(self.pattern):
            raise ValueError(f"The pattern for {self.kind} can match an empty text")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]+)",
        group=1,
        min_length=40,
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Offsets are in code points, end exclusive. The array is sorted by start, then by the order of
    ``rules``; secrets from different rules may overlap. It is empty for null and empty texts.
    Duplicate input rows produce duplicate output rows. Pass a materialised ``index`` of these
    documents, from ``trigrams.build_index``, to avoid rebuilding it.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret in ``docs``, or each run of overlapping secrets, with ``mask``.

    No rows are dropped. Texts without secrets, including nulls, are unchanged.
    """
    text = F.col("row.text")
    secrets = F.col("secrets")
    masked = F.when(F.size(secrets) > 0, _mask_text(text, secrets, mask)).otherwise(
        text
    )
    scanned = _scan_documents(docs, rules, index)
    return scanned.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the ``secrets`` found in it."""
    queries = [Query.of(rule.pattern) for rule in rules]
    if index is None:
        index = build_index(docs, set().union(*(query.trigrams() for query in queries)))

    # Join on a hash so that null ids match too. Collisions only make rows candidates for more rules.
    join_key = F.xxhash64("doc_id").alias("key")
    candidates = search(index.withColumn("doc_id", join_key), queries).toDF(
        "key", "hits"
    )
    joined = lookup_join(
        docs.select(join_key, F.struct("*").alias("row")), candidates, ["key"], "left"
    )

    text, splits = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = F.expr(
            "true" if query == MATCH_ALL else f"getbit(hits, {rule_index}) = 1"
        )
        splits.append(
            F.when(is_candidate & text.rlike(rule.pattern), _split_by_rule(rule, text))
        )
    spans = F.flatten(F.array_compact(F.transform(F.array(*splits), _compute_spans)))
    secrets = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(span["kind"], span["start"], span["end"]),
    )
    return joined.select("row", secrets.cast(_SECRETS_SCHEMA).alias("secrets"))


def _split_by_rule(rule: Rule, text: Column) -> Column:
    pattern = F.lit(rule.pattern)
    return F.struct(
        F.lit(rule.kind).alias("kind"),
        F.lit(max(rule.min_length, 1)).alias("min_length"),
        F.lit(rule.whole_match).alias("whole_match"),
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )


def _compute_spans(cut: Column, rule: Column) -> Column:
    """Compute secret spans from ``cut``, the ``_split_by_rule`` result for rule index ``rule``.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = F.when(cut["whole_match"], match).otherwise(secret)
        return F.when(
            F.length(secret) >= cut["min_length"], F.length(span_text)
        ).otherwise(0)

    def build_span(end: Column, length: Column) -> Column:
        fields = {"start": end - length, "rule": rule, "end": end, "kind": cut["kind"]}
        span_struct = F.struct(*(field.alias(name) for name, field in fields.items()))
        return F.when(length > 0, span_struct)

    end_deltas = F.zip_with(
        cut["gaps"], cut["matches"], lambda gap, match: F.length(gap) + F.length(match)
    )
    lengths = F.zip_with(cut["matches"], cut["secrets"], get_span_length)
    spans = F.zip_with(
        running_totals(end_deltas), F.array_prepend(lengths, 0), build_span
    )
    return F.when(cut.isNotNull(), F.array_compact(spans))


def _mask_text(text: Column, secrets: Column, mask: str) -> Column:
    """Join the non-secret segments with ``mask``. Fixed-width UTF-32 avoids a scan per slice."""

    def get_boundaries(field_name: str, delta: int) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.struct(
                secret[field_name].alias("at"), F.lit(delta).alias("step")
            ),
        )

    def merge_overlaps(boundaries: Column) -> Column:
        def get_outer_offset(boundary: Column, depth: Column) -> Column:
            return F.when(
                (depth == 0) | (depth + boundary["step"] == 0), boundary["at"]
            )

        return F.array_compact(
            F.zip_with(boundaries, running_totals(boundaries["step"]), get_outer_offset)
        )

    def extract_segments(inputs: Column) -> Column:
        def extract_segment(cut: Column) -> Column:
            start = inputs["cuts"][cut]
            end = inputs["cuts"][cut + 1]
            # Prepend a space so that a leading U+FEFF is not dropped as a byte order mark.
            segment_bytes = F.substring(
                inputs["wide"], 4 * start + 1, 4 * (end - start)
            )
            return F.substr(
                F.decode(F.concat(F.lit(b"\0\0\0 "), segment_bytes), "UTF-32"), F.lit(2)
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(inputs["cuts"]) - 2, F.lit(2)), extract_segment
        )

    mask_offsets = bind_once(
        F.sort_array(F.concat(get_boundaries("start", -1), get_boundaries("end", 1))),
        merge_overlaps,
    )
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    offsets = F.concat(
        F.array(F.lit(0)), mask_offsets, F.array(F.octet_length(text))
    ).cast("array<int>")
    return F.array_join(
        bind_once(
            F.struct(offsets.alias("cuts"), utf32_text.alias("wide")), extract_segments
        ),
        mask,
    )
