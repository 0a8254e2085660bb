"""Secret detection using regex patterns and compression-based entropy scoring.

A string that follows a sensitive name is a candidate. Variables, placeholders and phrases compress well,
because zstandard can match them against the surrounding code or a dictionary of the most frequent
identifiers in the corpus. A randomly generated secret has no such matches and costs its full entropy.

Human-chosen passwords compress as well as ordinary words, so a literal assigned to a password-like name is
treated as a secret regardless of its score. It is reported as `quoted` if no other finding covers it.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.corpus import Corpus
from tillroll.llm.tasks import prepare_workers

BASE_KINDS = ("assign", "access", "hex")
NOVEL, QUOTED = "novel", "quoted"
KINDS = (*BASE_KINDS, NOVEL, QUOTED)
PLACEHOLDER = "[SECRET]"
DICTIONARY_IDENTIFIERS = 4096

# Regex pattern and minimum secret length for each base kind.
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
_PASSWORD_NAME_PATTERN = (
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|(?:\b|_)pass\b)"
)
_SENSITIVE_NAME_PATTERN = rf"(?:{_PASSWORD_NAME_PATTERN}|(?i:key|credential|auth|signature|salt|session|cookie|(?:\b|_)sig\b))"
# Names, whitespace and values are matched with no length limit. Each run is entered once, keeping the scan linear.
_SENSITIVE_IDENTIFIER_PATTERN = (
    rf"(?<![\w-])(?=[\w-]*?{_SENSITIVE_NAME_PATTERN})[\w-]++"
)
_NAME_END = r"""[\\"'\]]*+\s*+"""
# Prefixes that can precede a secret: an assignment in code, config, markup or prose, a type-annotated assignment,
# an authorization scheme, a command-line option, and Dockerfile ENV and .netrc entries.
_SECRET_PREFIX_PATTERNS = (
    rf"{_SENSITIVE_IDENTIFIER_PATTERN}{_NAME_END}(?:=>|:=|[:=(,>]|value=|is\b)\s*+",
    rf"{_SENSITIVE_IDENTIFIER_PATTERN}:[ \t]*+&?[\w\[\]]++[ \t]*+=[ \t]*+",
    r"(?i:bearer|basic|authorization: *+[a-z]++) ++",
    rf"(?:(?=-)|ENV ++){_SENSITIVE_IDENTIFIER_PATTERN} ++",
    r"\blogin ++\S++\s++password ++",
)
# A quoted value extends to its closing quote regardless of content. The quotes themselves may be escaped.
_QUOTED_VALUE = r"""[bru]?(?P<quote>\\?["'`])(?P<secret>(?:(?!(?P=quote))(?:\\.|[^\\\r\n]))++)(?P=quote)"""
_UNQUOTED_VALUE = r"""(?:[bru\\]?["'`])?(?P<secret>[A-Za-z0-9+/_](?:[A-Za-z0-9+/_.~!#$%^*@-]*[A-Za-z0-9+/_-])?=*+)"""
_ASSIGNED_PASSWORD = (
    rf"{_PASSWORD_NAME_PATTERN}{_NAME_END}(?:=>|:=|[:=])\s*+{_QUOTED_VALUE}"
)
# Quoted text that is not a password: a variable, a format string, a mask, or code between two literals.
_PLACEHOLDER = r"\$?\{.*\}|<.*>|\$[A-Z_]+|(?:%s|\W)++|(?: [+%]|[,)]) .*"
_URL_PASSWORD = r"://[^\s/:@]*+:(?P<secret>[^\s/]+)@"
# A private key extends to its END marker or, if truncated, to the last consecutive base64 line.
_KEY_LINE = r"[A-Za-z0-9+/]{20,}+=*+"
_KEY_BLOCK = (
    r"PRIVATE KEY(?: BLOCK)?-----(?:\s|\\++[nr])*+"
    rf"(?P<secret>(?:(?:\s|\\++[nr])*+(?!-----)\S)++(?=(?:\s|\\++[nr])*+-----END)|(?:(?:\\++[nr]|\W)*?{_KEY_LINE})++)"
)
# Matches wherever any of the above can, using only RE2-compatible syntax.
_PREFILTER_PATTERN = (
    rf"""{_SENSITIVE_NAME_PATTERN}[\w-]*[\\"'\]]*\s*(?:[:=(,>]|value=|is\b)|(?:-|ENV +)[\w-]*{_SENSITIVE_NAME_PATTERN}"""
    r"|(?i:bearer|basic|password) |://[^\s/]*@|PRIVATE KEY"
)
# Lowercase letters, uppercase letters that do not start a word, digits, and symbols other than word separators.
_CHARACTER_CLASSES = (r"[a-z]", r".[A-Z](?![a-z]{2})", r"[0-9]", r"[^A-Za-z0-9_./=-]")
# Built-in code and placeholder vocabulary, for corpora with too little code to learn it from.
_CODE_WORDS = """
access account admin api application auth bearer cache change changeme client config connection context credentials
current data database default dummy environ environment example file fixme from generate getenv getProperty hash
header here insert key load local manager name none null options os.environ.get params password path placeholder
private process.env. provider public read redacted refresh replace request response sample secret self. service
session settings sha256 sha512 storage store string temporary test this. todo token user value variable your
0123456789 abcdefghijklmnopqrstuvwxyz your_api_key_here access_token secret_key get_
""".split()
_CODE_PRIMER = " ".join(
    case("_".join(["", *_CODE_WORDS, ""])) for case in (str.upper, str.title, str.lower)
)
# Candidates are compressed inside this template because a frame has fixed overhead and its last bytes are never matched.
_COMPRESSION_TEMPLATE = (
    "\1the measured value starts here\2{}\3and the measured value ends here\4"
)
# Keep secrets that recur across documents out of the dictionary: an identifier must not be a quoted
# or assigned value, and a long one must consist of several words.
_WORD_SEQUENCE = (
    r"^_*+(?:(?:[A-Z]?[a-z]{2,14}+(?![a-z])|[A-Z]{2,14}+(?![A-Za-z]))_*+)++$"
)
_IDENTIFIER = r"(?<![^\s.(\[{,])(?<![:=>] )[A-Za-z_]{5,40}+(?![^\s.()\[\],:;=])"
_ALPHABETS = [
    string.digits + letters
    for letters in (
        "",
        "abcdef-",
        "ABCDEF-",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
    )
]
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, novelty: double>>"
_OffsetRange = tuple[int, int]


class Span(NamedTuple):
    """A finding at code point offsets [`start`, `end`). `novelty` is set only for the `novel` kind.

    An `assign` span includes the name, and its value begins at `secret_start`. Other kinds cover only the secret.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    novelty: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text.

    Attributes:
        identifiers: Common identifiers, in ascending order of frequency.
        min_novelty: Minimum ratio of a candidate's compressed size to that of a random string of the
            same length for the candidate to be reported.
        min_variety: Minimum product of a candidate's length and its number of character classes, needed
            because any short word is incompressible. Twelve lowercase letters meet the default, as does `x7Kp`.
        context_chars: Number of characters on each side of a candidate to use as compression context.
    """

    identifiers: tuple[str, ...] = ()
    min_novelty: float = 0.875
    min_variety: int = 12
    context_chars: int = 512

    @classmethod
    def primed_on(
        cls, documents: DataFrame, max_identifiers: int = DICTIONARY_IDENTIFIERS
    ) -> SecretScanner:
        """Build a scanner from the top identifiers by document frequency, ignoring those in only one document."""
        doc_identifiers = F.array_distinct(
            F.regexp_extract_all("text", F.lit(_IDENTIFIER), 0)
        )
        counts = (
            documents.select(F.explode(doc_identifiers).alias("name"))
            .groupBy("name")
            .count()
        )
        # Making the regex filter depend on the count prevents predicate pushdown, which would run it on every occurrence.
        counts = counts.where(
            F.when(F.col("count") > 1, F.col("name")).rlike(_WORD_SEQUENCE)
        )
        top_identifiers = (
            counts.orderBy(F.desc("count"), "name").limit(max_identifiers).collect()
        )
        return cls(tuple(row.name for row in reversed(top_identifiers)))

    def spans(self, text: str) -> list[Span]:
        """Return all findings sorted by start, then kind. Matches of each base kind are leftmost and non-overlapping."""
        spans = [
            Span(kind, *match.span(), match.start("secret"))
            for kind, (pattern, min_length) in _BASE_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match["secret"]) >= min_length
        ]
        for (start, end), parts in dict(_find_candidates(text)).items():
            scores = (
                self.novelty(text, *part)
                for part in parts
                if _complexity_score(text[slice(*part)]) >= self.min_variety
            )
            if (
                novelty := next(
                    (score for score in scores if score >= self.min_novelty), None
                )
            ) is not None:
                spans.append(Span(NOVEL, start, end, start, novelty))
        covered = {(span.secret_start, span.end) for span in spans}
        for match in re.finditer(_ASSIGNED_PASSWORD, text, re.ASCII):
            if match.span("secret") not in covered and not re.fullmatch(
                _PLACEHOLDER, match["secret"]
            ):
                spans.append(Span(QUOTED, *match.span("secret"), match.start("secret")))
        return sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes a span adds given its context, relative to a random string of the same length."""
        candidate = text[start:end]
        context = (
            text[end : end + self.context_chars]
            + text[max(0, start - self.context_chars) : start]
        )
        # Remove the candidate from its context so that a repeated secret does not compress against itself.
        dictionary_text = " ".join(
            [
                *self.identifiers,
                _CODE_PRIMER,
                context.replace(candidate, ""),
                _COMPRESSION_TEMPLATE,
            ]
        )
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=_compression_params()
        )
        payloads = (
            _COMPRESSION_TEMPLATE.format(value).encode()
            for value in ("", candidate, _random_baseline(candidate))
        )
        empty_size, candidate_size, baseline_size = (
            len(compressor.compress(payload)) for payload in payloads
        )
        return (candidate_size - empty_size) / max(baseline_size - empty_size, 1)

    def redact(self, text: str) -> str:
        """Replace each secret with a placeholder, merging overlapping spans. Names in assignments are preserved."""
        parts, cursor = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.spans(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_secrets(
    documents: DataFrame, scanner: SecretScanner | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of the secrets found in its `text`.

    The default scanner builds its dictionary from `documents`. Null or empty text has no spans. Duplicate
    rows and rows with a null id are all scanned. Other columns are ignored, and empty input returns no
    rows. Text is never truncated; time and memory are linear in its length.
    """
    scanner = scanner or SecretScanner.primed_on(documents)
    spans = _apply_with_prefilter(documents.sparkSession, scanner.spans, _SPANS_TYPE)
    return documents.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner | None = None
) -> DataFrame:
    """Redact the secrets in `text`, preserving all rows and columns. Null text stays null."""
    scanner = scanner or SecretScanner.primed_on(documents)
    redacted = _apply_with_prefilter(documents.sparkSession, scanner.redact, "string")
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and offsets for each document without exposing the secret values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    counts = {
        kind: F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    }
    return find_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *[counts[kind] for kind in BASE_KINDS],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        counts[NOVEL],
    )


def _apply_with_prefilter(
    spark: SparkSession, func: Callable[[str], object], result_type: str
) -> Column:
    """Return `func(text)` where any pattern matches, else null. Most texts are clean, so one regex pass skips them."""
    prepare_workers(spark)
    patterns = [
        *(pattern for pattern, _ in _BASE_PATTERNS.values()),
        _PREFILTER_PATTERN,
    ]
    combined_pattern = "|".join(patterns).replace("?P<secret>", "?:")
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern).fill_null(False)
        ):
            results[row] = func(texts[row].as_py())
        return pa.array(results, arrow_type)

    return apply("text")


def _find_candidates(text: str) -> Iterator[tuple[_OffsetRange, list[_OffsetRange]]]:
    """Yield each candidate's range and the ranges to score: the whole value, or each line of a private key."""
    quoted_re, unquoted_re, key_line_re = (
        re.compile(pattern, re.ASCII)
        for pattern in (_QUOTED_VALUE, _UNQUOTED_VALUE, _KEY_LINE)
    )
    for value_start in (
        match.end()
        for pattern in _SECRET_PREFIX_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    ):
        value = quoted_re.match(text, value_start)
        # Treat quoted text containing spaces as prose, where only the first word can be a secret.
        if value := (
            value
            if value and " " not in value["secret"]
            else unquoted_re.match(text, value_start)
        ):
            yield value.span("secret"), [value.span("secret")]
    for match in re.finditer(_URL_PASSWORD, text, re.ASCII):
        yield match.span("secret"), [match.span("secret")]
    for match in re.finditer(_KEY_BLOCK, text, re.ASCII):
        yield match.span("secret"), [
            line.span() for line in key_line_re.finditer(text, *match.span("secret"))
        ]


def _complexity_score(candidate: str) -> int:
    return len(candidate) * sum(
        bool(re.search(char_class, candidate)) for char_class in _CHARACTER_CLASSES
    )


def _random_baseline(candidate: str) -> str:
    """Return a fixed-seed random string of the same length, drawn from the smallest standard alphabet that fits."""
    alphabet = next(
        (letters for letters in _ALPHABETS if set(candidate) <= set(letters)),
        _ALPHABETS[-1],
    )
    return "".join(random.Random(0).choices(alphabet, k=len(candidate)))


def _compression_params() -> zstandard.ZstdCompressionParameters:
    """Return zstd parameters that find word-length matches, with tables small enough to rebuild per candidate."""
    return zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=15,
        chain_log=16,
        window_log=17,
    )
