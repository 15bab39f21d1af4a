"""Detect secrets and link related credential parts by proximity.

A credential has a secret and usually an identifier or an endpoint. Strong patterns are always
reported. Weak ones are reported only when a complementary part occurs nearby in the same scope.
The scan uses only built-in DataFrame functions and shuffles match positions, never document text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crewledger.llm.corpus import row_key
from crewledger.operators.keyed import lookup
from crewledger.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A regex detection rule. Matches are leftmost and non-overlapping; those failing the `valid` regex are dropped."""

    kind: str
    role: str
    is_strong: bool
    pattern: str
    valid: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_CLASS = "[A-Za-z0-9+/_.=-]"
_URL = r"""(?<![a-z])[a-z]{2,12}+://[^\s"'<>]+"""
_URL_USER = r"""[^\s:/@"'<>]"""
_URL_PASSWORD = r"""[^\s/@"'<>]"""
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
# Match a key through its footer or, if the footer is truncated, through its last Base64 line.
_KEY_BODY = (
    rf"(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}|(?:\s++[A-Za-z0-9+/=]{{16,}}+)*+)"
)

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE_CHAR_CLASS}+)",
        rf"""^[^:=]*[:=]\x20*["']?{_VALUE_CHAR_CLASS}{{6}}""",
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{24,}"),
    Detector("private_key", SECRET, True, f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}"),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:user(?:name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}",
    ),
    # Match and then discard URLs so that their paths are not mistaken for secrets.
    Detector(
        "opaque",
        SECRET,
        False,
        f"{_URL}|[A-Za-z0-9+/_-]{{20,}}={{0,2}}",
        "^(?!.*://)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
    ),
    Detector(
        "short_secret",
        SECRET,
        False,
        rf"(?i)p(?<![a-z]p)(?:wd|ass|assphrase|in){_ASSIGNMENT_OPERATOR}[^\s\"',;]{{4,}}",
    ),
    Detector("url", ENDPOINT, False, _URL),
    Detector(
        "url_user", IDENTIFIER, False, f"(?<=://){_URL_USER}++(?=:{_URL_PASSWORD}++@)"
    ),
    Detector(
        "url_password",
        SECRET,
        False,
        f"(?<=:)(?<=://{_URL_USER}{{0,128}}:){_URL_PASSWORD}++(?=@)",
    ),
    Detector(
        "url_host",
        ENDPOINT,
        False,
        f"(?<=@)(?<=://{_URL_PASSWORD}{{1,512}}@)[A-Za-z0-9.-]+(?::[0-9]+)?",
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:host|server|endpoint){_ASSIGNMENT_OPERATOR}[a-z0-9-]++\.[a-z0-9.-]*[a-z0-9](?::[0-9]+)?",
    ),
)

# A blank line or a section header such as `[profile]` starts a new scope.
_SCOPE_BOUNDARY = Detector(
    "scope", "scope", False, r"\n(?:[\x20\t\r]*\n|\[[^\]\n]{1,80}\])"
)


def _lookup_by_detector(values: Sequence, index: Column | str = "detector") -> Column:
    return get(lit(list(values)), index)


def _find_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per valid match with `row_key`, the `detector` index, `start`, `end` and `scope`."""
    detectors = [*detectors, _SCOPE_BOUNDARY]
    match_arrays = [
        regexp_extract_all("text", lit(detector.pattern), 0) for detector in detectors
    ]
    df = docs.select(row_key(), "text", array(*match_arrays).alias("found"))

    # A match's end offset is the running total of gap and match lengths. Only texts with a match are split.
    def zip_with_gaps(index: int) -> Column:
        matches = col("found")[index]
        gaps = transform(
            split("text", detectors[index].pattern), lambda gap: length(gap)
        )
        return when(
            size(matches) > 0, arrays_zip(matches.alias("match"), gaps.alias("gap"))
        )

    has_matches = exists(
        F.slice("found", 1, len(detectors) - 1), lambda matches: size(matches) > 0
    )
    by_detector = when(has_matches, array(*map(zip_with_gaps, range(len(detectors)))))
    df = df.select("row_key", posexplode(by_detector).alias("detector", "matches"))
    df = df.select("row_key", "detector", posexplode("matches").alias("nth", "step"))
    is_valid = get(
        array(*(col("step.match").rlike(detector.valid) for detector in detectors)),
        "detector",
    )
    match_lengths = df.filter("step.match is not null").select(
        "row_key",
        "detector",
        "nth",
        "step.gap",
        length("step.match").alias("length"),
        is_valid.alias("valid"),
    )

    end = F.sum(expr("gap + length")).over(
        Window.partitionBy("row_key", "detector").orderBy("nth")
    )
    spans = (
        match_lengths.distinct()
        .repartition("row_key")
        .withColumn("end", end)
        .filter("valid")
    )
    is_boundary = col("detector") == len(detectors) - 1
    scope = count_if(is_boundary).over(Window.partitionBy("row_key").orderBy("start"))
    spans = spans.withColumn("start", col("end") - col("length")).withColumn(
        "scope", scope
    )
    return spans.filter(~is_boundary).select(
        "row_key", "detector", "start", "end", "scope"
    )


def _with_linked_flag(
    matches: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Add `linked`: whether a complementary match in the same scope is within `reach` characters before or after.

    The range join is implemented as an equi-join on bins of `reach` characters. If an interval of that
    length contains any match boundary, it contains the last of one bin or the first of the next, so each
    match joins to at most four rows regardless of match density.
    """
    is_secret = _lookup_by_detector([detector.role == SECRET for detector in detectors])
    join_keys = ["row_key", "scope", "is_secret", "side", "cell"]
    edges = expr("stack(2, 'before', end, 'after', start)").alias("side", "edge")
    complements = matches.select(
        "row_key", "scope", (~is_secret).alias("is_secret"), edges
    )
    complements = complements.withColumn("cell", floor(col("edge") / reach)).groupBy(
        *join_keys
    )
    complements = complements.agg(
        F.min("edge").alias("first_edge"), F.max("edge").alias("last_edge")
    )

    intervals = expr(f"stack(2, 'before', start - {reach}, 'after', end)").alias(
        "side", "low"
    )
    low = col("low")
    first_bin = floor(col("low") / reach)
    probes = matches.select("*", is_secret.alias("is_secret"), intervals)
    joined = probes.withColumn("cell", explode(array(first_bin, first_bin + 1))).join(
        complements, join_keys, "left"
    )
    is_near = col("first_edge").between(low, low + reach) | col("last_edge").between(
        low, low + reach
    )
    return joined.groupBy("row_key", "detector", "start", "end").agg(
        (count_if(is_near) > 0).alias("linked")
    )


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, an array of `kind`, `role`, `start`, `end` and `linked`.

    Offsets are in code points, with an exclusive end. Findings are sorted by start, then by detector
    order. A secret is linked if a non-overlapping identifier or endpoint is at most `reach` characters
    away in the same scope, and vice versa. A weak match is reported only if it is linked. The matched
    text is never returned.

    A null or empty text has no findings. Every input row gets its own findings, even if its id is null
    or duplicated. Other columns are ignored.
    """
    matches = materialize(_find_matches(docs, detectors)).rows
    reported = _with_linked_flag(matches, detectors, reach).filter(
        col("linked")
        | _lookup_by_detector([detector.is_strong for detector in detectors])
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "detector", "end", "linked"))
    )

    def to_finding(span: Column) -> Column:
        return struct(
            _lookup_by_detector(
                [detector.kind for detector in detectors], span["detector"]
            ).alias("kind"),
            _lookup_by_detector(
                [detector.role for detector in detectors], span["detector"]
            ).alias("role"),
            *(span[name].alias(name) for name in ("start", "end", "linked")),
        )

    findings = reported.groupBy("row_key").agg(
        transform(sorted_spans, to_finding).alias("findings")
    )
    joined = lookup(docs.select(row_key()), findings, "row_key")
    return joined.select(
        "row_key.doc_id", coalesce("findings", array()).alias("findings")
    )
