"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. Small
deterministic parsers run only at those positions to find a value's boundaries and validate it, so
plain prose costs one automaton transition per character regardless of the number of rules.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickloom.llm.columns import sanitize_text

# A parser takes (text, anchor position, minimum start position) and returns a match or None.
Parser = Callable[[str, int, int], re.Match | None]
Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive", "Square")


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of personal data: lowercase anchors, a parser and a validator.

    The value is the match's last capture group, or the whole match if there is none. Matches of
    the same rule never overlap, and matched text that fails validation is not rescanned.
    """

    kind: str
    anchors: Sequence[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def make_backscan_parser(regex: str, backscan_chars: str = "") -> Parser:
    """Build a parser that scans back from the anchor over `backscan_chars` and matches `regex`."""
    pattern = re.compile(regex)

    def parse(text: str, anchor_pos: int, min_start: int) -> re.Match | None:
        while anchor_pos > min_start and text[anchor_pos - 1] in backscan_chars:
            anchor_pos -= 1
        return pattern.match(text, anchor_pos)

    return parse


def make_window_parser(regex: str, reach: int) -> Parser:
    """Build a parser for a `regex` match shorter than `reach` characters containing the anchor."""
    pattern = re.compile(regex)

    def parse(text: str, anchor_pos: int, min_start: int) -> re.Match | None:
        matches = pattern.finditer(
            text, max(min_start, anchor_pos - reach), anchor_pos + reach
        )
        return next(
            (match for match in matches if match.start() <= anchor_pos < match.end()),
            None,
        )

    return parse


def make_keyword_rule(
    kind: str, keywords: Sequence[str], value: str, is_valid: Callable[[str], bool]
) -> Rule:
    """Build a rule matching the `value` regex after a keyword, as in `Account no.: 12345678`."""
    keyword_regex = "|".join(map(re.escape, keywords))
    prefix_regex = rf"(?i:\b(?:{keyword_regex})\.?(?: (?:number|no\.?|nr\.?))?(?: is)?)[ :#=]{{1,4}}"
    return Rule(
        kind,
        keywords,
        make_backscan_parser(rf"{prefix_regex}({value})(?!\w)"),
        is_valid,
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn_check(value: str) -> bool:
    if len(value) < 12 or not 12 <= len(digits := _extract_digits(value)) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Require three groups to exclude loopback addresses and slices or scoped names in source code.
    return len(re.findall("[^:]+", value)) >= 3


def _is_iban(value: str) -> bool:
    normalized = value.replace(" ", "")
    digits = "".join(
        str(int(character, 36)) for character in normalized[4:] + normalized[:4]
    )
    return len(normalized) >= 15 and int(digits) % 97 == 1


def _is_social_security_number(value: str) -> bool:
    digits = _extract_digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Rules that match on format alone, without a keyword.
BASE_RULES = (
    Rule(
        "email",
        ("@",),
        make_backscan_parser(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            _EMAIL_LOCAL_CHARS,
        ),
    ),
    Rule(
        "ip",
        [f"{digit}." for digit in string.digits],
        make_backscan_parser(r"[0-9]++(?:\.[0-9]++){3}", string.digits),
        _is_ipv4,
    ),
    Rule(
        "card",
        string.digits,
        make_backscan_parser(r"[0-9](?:[ -]?[0-9])++"),
        _passes_luhn_check,
    ),
    Rule(
        "phone",
        [f"+{digit}" for digit in string.digits],
        make_backscan_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
)

RULES = (
    *BASE_RULES,
    Rule(
        "masked_email",
        ("[at]", "(at)"),
        make_window_parser(
            r"(?i)(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,32}"
            r"(?:(?:\.| ?[\[(]dot[\])] ?)[a-z][\w-]{1,24}){1,3}",
            reach=200,
        ),
    ),
    Rule("url_login", ("://",), make_backscan_parser(r"://([^\s/?#@]{1,256}+)@")),
    Rule(
        "ipv6",
        ("::", *(f"{digit}:" for digit in string.digits)),
        make_window_parser(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", reach=41
        ),
        _is_ipv6,
    ),
    make_keyword_rule(
        "local_phone",
        ("telephone", "tel", "phone", "mobile", "fax"),
        r"\(?[0-9][ ()./0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    make_keyword_rule(
        "iban",
        ("iban",),
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _is_iban,
    ),
    make_keyword_rule(
        "account",
        ("account", "acct"),
        r"[0-9](?:[ -]?[0-9]){5,19}",
        _make_digit_count_validator(6, 20),
    ),
    make_keyword_rule(
        "ssn",
        ("ssn", "social security"),
        r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        _is_social_security_number,
    ),
    make_keyword_rule(
        "passport", ("passport",), r"[A-Z0-9]{6,9}", _make_digit_count_validator(5, 9)
    ),
    Rule(
        "address",
        [f" {suffix.lower()}" for suffix in _STREET_SUFFIXES],
        make_window_parser(
            r"\b[0-9]{1,5}[A-Za-z]? (?:[A-Z0-9][\w'.-]{0,19} ){1,3}"
            rf"(?:{'|'.join(_STREET_SUFFIXES)})\b",
            reach=82,
        ),
    ),
)


def find_personal_data_spans(
    text: Column | str, rules: Sequence[Rule] = RULES
) -> Column:
    """Return an array of all (kind, start, end) spans, sorted by start and then by rule order.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans of different kinds
    may overlap. Null or empty text returns an empty array.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(rules)
        for texts in batches:
            yield pa.array(
                [spans for _, spans in _scan(texts, automaton, rules)], _SPANS_TYPE
            )

    return find(sanitize_text(text))


def redact_personal_data(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Replace each detected span with its kind, e.g. `[EMAIL]`. Null text becomes an empty string.

    Overlapping spans are merged and labelled with the kind of the first span.
    """

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(rules)
        for texts in batches:
            yield pa.array(
                [_redact_spans(*result) for result in _scan(texts, automaton, rules)],
                pa.string(),
            )

    return redact(sanitize_text(text))


def _build_automaton(rules: Sequence[Rule]) -> ahocorasick.Automaton:
    rule_ids_by_anchor = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for anchor in rule.anchors:
            rule_ids_by_anchor[anchor].append(rule_id)
    automaton = ahocorasick.Automaton()
    for anchor, rule_ids in rule_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rule_ids))
    automaton.make_automaton()
    return automaton


def _scan(
    texts: pa.Array, automaton: ahocorasick.Automaton, rules: Sequence[Rule]
) -> Iterator[tuple[str, list[Span]]]:
    for text, lowercase_text in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
    ):
        spans = []
        min_starts = [0] * len(rules)
        for last_pos, (anchor_length, rule_ids) in automaton.iter(lowercase_text):
            anchor_pos = last_pos + 1 - anchor_length
            for rule_id in rule_ids:
                rule = rules[rule_id]
                min_start = min_starts[rule_id]
                if anchor_pos >= min_start and (
                    match := rule.parse(text, anchor_pos, min_start)
                ):
                    min_starts[rule_id] = match.end()
                    start, end = match.span(match.lastindex or 0)
                    if rule.is_valid(text[start:end]):
                        spans.append((start, rule_id, end))
        yield text, [
            (rules[rule_id].kind, start, end) for start, rule_id, end in sorted(spans)
        ]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
