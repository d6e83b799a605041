"""Detect secrets in text by linking the parts of a credential. The query plan uses no Python UDFs.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported
on their own. Weak matches, such as a user name or a short password, are common in harmless text, so they
are reported only if an interval join finds a complementary part nearby in the same scope: a secret for an
identifier or endpoint, and either of these for a secret.

The scan reads the text once. It persists and shuffles only lengths and offsets, never text or secrets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.lookups import filter_by_keys
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.sources.folders import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class SecretRule(NamedTuple):
    """A regex detection rule that selects the leftmost non-overlapping matches of ``pattern``.

    Matches whose first capture group is shorter than ``shortest`` are discarded.
    """

    kind: str
    role: str | None
    strong: bool
    pattern: str
    shortest: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_WORD_START = r"(?<![A-Za-z0-9])"
_VALUE_CHAR = r"""[^\s"',;&<>]"""
_KEY_CHAR = r"[A-Za-z0-9+/_-]"
# URL schemes of databases, message queues and file services that require authentication.
_URL_SCHEME_PATTERN = "amqps?|ftps?|ldaps?|mariadb|mongodb(?:[+]srv)?|mysql|postgres(?:ql)?|rediss?|s3|sftp|smtps?|sqlserver|ssh"

RULES = (
    SecretRule(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretRule("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", SECRET, True, "[0-9a-f]{24,}"),
    SecretRule(
        "account",
        IDENTIFIER,
        False,
        rf"{_WORD_START}(?i:(?:access_?key|account|user)(?:_?(?:id|name|sid))?|(?:app|client)_?id|login|uid)"
        rf"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{2,}}",
    ),
    SecretRule(
        "passcode",
        SECRET,
        False,
        rf"{_WORD_START}(?i:pass(?:phrase|wd|word)?|pin|pwd|secret){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{3,}}",
    ),
    SecretRule("userinfo", SECRET, False, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)"),
    SecretRule(
        "opaque",
        SECRET,
        False,
        rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{32}})(?={_KEY_CHAR}*?[a-z])(?={_KEY_CHAR}*?[A-Z])(?={_KEY_CHAR}*?[0-9]){_KEY_CHAR}++={{0,2}}",
    ),
    SecretRule(
        "service",
        ENDPOINT,
        False,
        rf"{_WORD_START}(?i:(?:{_URL_SCHEME_PATTERN})://|https?://(?=api[.-]|[^\s/@]++@))(?:[^\s/@]++@)?[A-Za-z0-9_.:-]++",
    ),
    SecretRule(
        "host",
        ENDPOINT,
        False,
        rf"{_WORD_START}(?i:endpoint(?:_?url)?|host(?:name)?|server){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{3,}}",
    ),
)

# A scope ends at a blank line, a bracketed section header, a YAML document separator or a code fence.
_SCOPE_END_RULE = SecretRule(
    "scope", None, False, r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\][\x20\t\r]*+\n|---|```)"
)
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_IS_REPORTED_SQL = "(strong OR size(linked) > 0)"
# Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, reach: int = 200, rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Return the doc_id and detected ``spans`` for each row of ``docs``, with spans sorted by start, then rule order.

    Each span has a kind, a role, ``start`` and exclusive ``end`` offsets in code points, a ``strong`` flag,
    and ``linked``, the complementary roles found in the same scope within ``reach`` code points. A weak
    match contained in a strong match does not count as a separate part.

    Texts are scanned in full regardless of length, and null or empty texts have no spans. Duplicate rows
    get identical spans. Rows with a shared or null id each get the spans of their own text. Other columns
    are ignored, and empty input produces empty output.
    """
    doc_keys_df, parts_df = _find_candidates(docs, reach, rules)
    span = F.struct("kind", "role", "start", "end", "strong", "linked").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule", span)))["span"]
    spans_df = (
        parts_df.filter(_IS_REPORTED_SQL)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sorted_spans.alias("spans"))
    )
    joined_df = join_on(
        doc_keys_df, disable_broadcast(spans_df), _DOCUMENT_KEYS, "left", null_safe=True
    )
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    reach: int = 200,
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Replace each span reported by :func:`find_secrets` with ``mask``, keeping all rows and columns of ``docs``.

    Overlapping spans are merged into one mask. The mask also covers any weak secret that starts inside a
    span, so a password is fully redacted even if its strong match stops at a character such as '!'.

    Texts without spans, including null and empty ones, are unchanged. Duplicate rows are masked
    identically, and empty input produces empty output. Masking runs in linear time regardless of text
    length and span count.
    """
    gaps_df = materialize(
        _compute_unmasked_gaps(
            _select_parts_to_mask(_find_candidates(docs, reach, rules)[1])
        ),
        "secret-gaps",
    )
    key_cols = [words.doc_id(), words.text_hash()]
    affected_keys_df = gaps_df.select(*_DOCUMENT_KEYS)
    affected_df = filter_by_keys(docs, key_cols, affected_keys_df, "left_semi").select(
        *key_cols, F.struct("*").alias("row")
    )
    masked_row = F.col("row").withField("text", _mask_text(F.col("row.text"), mask))
    masked_df = join_on(
        affected_df, disable_broadcast(gaps_df), _DOCUMENT_KEYS, null_safe=True
    ).select(F.inline(F.array(masked_row)))
    return filter_by_keys(docs, key_cols, affected_keys_df, "left_anti").union(
        masked_df
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a string such as 'access:4:24,opaque:30:70'."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_candidates(
    docs: DataFrame, reach: int, rules: tuple[SecretRule, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return the document keys of every input row, and the candidate credential parts with their linked roles."""
    if reach < 1:
        raise ValueError(f"reach must be positive, not {reach}")
    scanned_df = materialize(_scan(docs, rules), "secret-matches")
    return scanned_df.select(*_DOCUMENT_KEYS), _linked(
        _extract_credential_parts(scanned_df, (*rules, _SCOPE_END_RULE)), reach
    )


def _select_parts_to_mask(parts_df: DataFrame) -> DataFrame:
    """Keep the reported parts and any other secret that starts inside one of them."""
    max_reported_end = F.max(F.expr(f"if({_IS_REPORTED_SQL}, end, 0)")).over(
        Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    )
    is_overlapping_secret = f"role = '{SECRET}' AND start < reported_to"
    return parts_df.withColumn("reported_to", max_reported_end).filter(
        f"{_IS_REPORTED_SQL} OR ({is_overlapping_secret})"
    )


def _compute_unmasked_gaps(parts_df: DataFrame) -> DataFrame:
    """For each document with parts, return the unmasked ``gaps`` before them and the offset of its unmasked ``tail``."""
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = parts_df.withColumn(
        "clear_from", F.zeroifnull(F.max("end").over(preceding_window))
    )
    gap = F.expr(
        "if(start >= clear_from, struct(clear_from AS start, start - clear_from AS length), NULL)"
    )
    return offsets_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )


def _mask_text(text: Column, mask: str) -> Column:
    """Join the gaps and the tail with ``mask``. Gaps are sliced from fixed-width UTF-32 to avoid scanning for offsets."""

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM),
                    utf32_bytes.substr(4 * gap.start + 1, 4 * gap.length),
                ),
                "UTF-32",
            )

        return F.transform("gaps", decode_gap)

    # Bind the encoded text to a lambda argument so it is encoded once rather than once per gap.
    segments = F.transform(F.array(F.encode(text, "UTF-32")), extract_gaps)[0]
    return F.array_join(
        F.array_append(segments, F.substr(text, F.col("tail") + 1)), mask
    )


def _scan(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Return each document's ``matches``: one array per rule, plus a final array of scope boundaries.

    Every link involves a secret, so weak identifiers, weak endpoints and scopes are irrelevant in a text
    with no secret match. Their patterns are evaluated only on texts that have one.
    """

    def extract_matches(rule: SecretRule) -> Column:
        return F.regexp_extract_all("text", F.lit(rule.pattern), 0)

    rules_by_col = {
        f"found_{index}": rule for index, rule in enumerate((*rules, _SCOPE_END_RULE))
    }
    primary_cols = {
        name: extract_matches(rule)
        for name, rule in rules_by_col.items()
        if rule.strong or rule.role == SECRET
    }
    secret_count = sum(
        (F.size(name) for name, rule in rules_by_col.items() if rule.role == SECRET),
        F.lit(0),
    )
    conditional_cols = {
        name: F.when(secret_count > 0, extract_matches(rule))
        for name, rule in rules_by_col.items()
        if name not in primary_cols
    }
    extracted_df = (
        docs.select(words.doc_id(), words.text_hash(), words.text())
        .withColumns(primary_cols)
        .withColumns(conditional_cols)
    )
    match_cols = map(_measured, rules_by_col, rules_by_col.values())
    return extracted_df.select(*_DOCUMENT_KEYS, F.array(*match_cols).alias("matches"))


def _measured(found: str, rule: SecretRule) -> Column:
    """Compute the length of each match and of the gap before it. A single split yields all gaps in one pass."""

    def measure_match(gap: Column, match: Column) -> Column:
        meets_min_length = (
            F.length(F.regexp_extract(match, rule.pattern, 1)) >= rule.shortest
            if rule.shortest
            else F.lit(True)
        )
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            meets_min_length.alias("passes"),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(found))
    return F.when(F.size(found) > 0, F.zip_with(gaps, found, measure_match))


def _extract_credential_parts(
    scanned_df: DataFrame, rules: tuple[SecretRule, ...]
) -> DataFrame:
    """Return one row per candidate credential part, with its rule, offsets and scope."""
    matches_df = (
        scanned_df.selectExpr(*_DOCUMENT_KEYS, "posexplode(matches) AS (rule, own)")
        .selectExpr(*_DOCUMENT_KEYS, "rule", "posexplode(own) AS (nth, match)")
        .select(*_DOCUMENT_KEYS, "rule", "nth", "match.*")
        .distinct()
        .repartition(*_DOCUMENT_KEYS)
    )
    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(
        cumulative_window.partitionBy(*_DOCUMENT_KEYS, "rule").orderBy("nth")
    )
    rule_cols = {
        name: F.lit([getattr(rule, name) for rule in rules])[F.col("rule")]
        for name in SecretRule._fields[:3]
    }
    offsets_df = (
        matches_df.withColumn("end", end)
        .filter("passes")
        .withColumns({"start": F.expr("end - length"), **rule_cols})
    )

    doc_window = cumulative_window.partitionBy(*_DOCUMENT_KEYS).orderBy(
        "start", F.desc("strong"), "rule"
    )
    scoped_df = offsets_df.withColumns(
        {
            "scope": F.count_if(F.isnull("role")).over(doc_window),
            "covered_to": F.max(F.expr("if(strong, end, 0)")).over(doc_window),
        }
    )
    parts_df = scoped_df.filter("role IS NOT NULL AND (strong OR end > covered_to)")
    return parts_df.select(*_DOCUMENT_KEYS, "scope", "rule", *rule_cols, "start", "end")


def _linked(parts_df: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using an interval join on bins of ``reach`` code points, avoiding a pairwise join of parts.

    A part's search range is longer than a bin, so it includes at least one edge of every bin it overlaps.
    It therefore overlaps one of a bin's parts if and only if it overlaps their bounding interval.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins_expr = f"explode(sequence((start - {margin}) DIV {reach}, (end + {margin}) DIV {reach})) AS cell"
        return parts_df.selectExpr("*", bins_expr)

    join_keys = [*_DOCUMENT_KEYS, "scope", "cell"]
    grouped_by_role = explode_bins(0).groupBy(
        *join_keys, F.col("role").alias("partner")
    )
    bounds_df = grouped_by_role.agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    is_in_range = F.expr(
        f"first_start <= end + {reach} AND last_end >= start - {reach}"
    )
    is_complementary = (F.col("role") == SECRET) != (F.col("partner") == SECRET)
    links_df = join_on(
        explode_bins(reach),
        disable_broadcast(bounds_df),
        join_keys,
        "left",
        condition=is_in_range & is_complementary,
        null_safe=True,
    )
    return links_df.groupBy(*parts_df.columns).agg(
        F.sort_array(F.collect_set("partner")).alias("linked")
    )
