"""High-recall generation of candidate PII spans, with format and context features.

Everything is a column expression over one row's text. Lookbehinds anchor a pattern to the start of a character run,
and possessive quantifiers prevent backtracking, so long runs are matched in linear time without growing the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    forall,
    left,
    length,
    lit,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from venturelake.functions.arrays import let, scan_array

_CONTEXT_CHARS = 40
_DIGIT = "[0-9]"
_START = "(?<![0-9A-Za-z])"
_END = "(?![0-9A-Za-z])"
_SPELLED_AT = r"[\[(](?i:at)[\])]"
_SPELLED_DOT = r"[\[(](?i:dot)[\])]"

# Preceding keywords and trailing units that suggest a number or code is not PII.
_NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|tracking|ticket|ref|item|part|version|build|commit|sha|md5|hash|checksum"
    "|total|price|score|page|published|updated|posted|released|time"
)
_UNITS_PATTERN = (
    r"(?i)^ ?(?:[€£]|%(?!%)|(?:usd|eur|km|kg|ms|bytes|units|people|views)\b)"
)


class CandidateGenerator(NamedTuple):
    """A regex `pattern` for one kind of PII, applied only to texts that match the `hint` prefilter.

    Each generator has either a validator (`certain`) or context keywords (`cues`).
    """

    kind: str
    hint: str
    pattern: str
    certain: Callable[[Column], Column] | None = None
    cues: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card(value: Column) -> Column:
    """Check for 14 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    luhn_terms = transform(
        digits, lambda d, i: when((i % 2 == 1) & (d < 9), d * 2 % 9).otherwise(d)
    )
    return length(_extract_digits(value)).between(14, 19) & (
        aggregate(luhn_terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Validate an IBAN (ISO 13616): with its first four characters moved to the end, it must equal 1 modulo 97."""
    rearranged = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(
        split(rearranged, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,38}$") & (remainder == 1)


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "local_phone",
        _DIGIT,
        rf"{_START}(?:\([0-9]{{2,5}}\)|[0-9]{{2}})(?:[ ./-]?[0-9]){{5,11}}{_END}",
        cues="tel|phone|mobile|cell|fax|call|whatsapp|handy|tél|móvil",
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        rf"{_START}(?:[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}|[A-Z]{{0,2}}[0-9]{{6,9}}[A-Z]?){_END}",
        cues="ssn|social security|passport|pasaporte|passeport|ausweis|dni|tax id|insurance|licen[cs]e n",
    ),
    CandidateGenerator(
        "account",
        _DIGIT,
        rf"{_START}[0-9](?:[ -]?[0-9]){{7,18}}{_END}",
        cues="account|acct|card|visa|konto|compte|cuenta|carte|tarjeta",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        rf"{_START}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_END}",
        cues="iban|account|bank|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "device_address",
        _DIGIT,
        rf"{_START}[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}}{_END}",
        cues="ip|mac|address|client|host",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        rf"{_START}[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{1,4}}{_END}",
        cues="born|birth|dob|geboren|geburt|naissance|nacid|nacimiento",
    ),
    CandidateGenerator(
        "secret",
        _DIGIT,
        "(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+",
        cues="token|secret|key|apikey|password|passwd|pwd|bearer|auth|credential",
    ),
    CandidateGenerator(
        "spelled_email",
        _SPELLED_AT,
        rf"(?<![\w.+-])[\w.+-]++ ?{_SPELLED_AT} ?[\w-]++(?:(?:\.| ?{_SPELLED_DOT} ?)[\w-]++)*+",
        cues="mail|email|contact|write|kontakt|correo",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return possibly overlapping candidate spans as (`start`, `end`, `generator`, `kind`, `certain`, `features`).

    Each generator emits its leftmost non-overlapping matches. Generators with a validator drop invalid matches and
    skip feature extraction for the rest. Offsets are zero-based code point positions, and ends are exclusive.
    """
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def find_matches(hint_flags: Column) -> Column:
        matches = [
            when(hint_flags[hints.index(gen.hint)], _matches(text, i))
            for i, gen in enumerate(GENERATORS)
        ]
        return array_compact(array(matches))

    def build_candidate(span: Column) -> Column:
        is_certain = span.generator.isin(
            [i for i, gen in enumerate(GENERATORS) if gen.certain]
        )
        return struct(
            *(span[name].alias(name) for name in ("start", "end", "generator")),
            lit([gen.kind for gen in GENERATORS])[span.generator].alias("kind"),
            is_certain.alias("certain"),
            when(~is_certain, _extract_features(span)).alias("features"),
        )

    def is_valid(span: Column) -> Column:
        checks = [
            when(span.generator == i, gen.certain(span.value))
            for i, gen in enumerate(GENERATORS)
            if gen.certain
        ]
        return coalesce(*checks, lit(True))

    spans = flatten(
        transform(
            let(array([text.rlike(hint) for hint in hints]), find_matches),
            _locate_matches,
        )
    )
    return transform(F.filter(spans, is_valid), build_candidate)


def _matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matches and the gaps around them, or null if there are no matches."""
    pattern = GENERATORS[generator_index].pattern
    fields = lit(generator_index).alias("generator"), split(text, pattern).alias("gaps")
    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(size(values) > 0, struct(*fields, values.alias("values"))),
    )


def _locate_matches(found: Column) -> Column:
    """Add offsets and context to each match. Its start is the total length of the preceding gaps and matches."""

    def build_span(value: Column, end: Column, i: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"),
            end.alias("end"),
            found.generator.alias("generator"),
            value.alias("value"),
            lpad(right(found.gaps[i], lit(_CONTEXT_CHARS)), _CONTEXT_CHARS, " ").alias(
                "before"
            ),
            left(found.gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = transform(
        found.values, lambda value, i: length(found.gaps[i]) + length(value)
    )
    return let(
        scan_array(segment_lengths, lit(0), operator.add),
        lambda ends: transform(
            found.values, lambda value, i: build_span(value, ends[i + 1], i)
        ),
    )


def _extract_features(span: Column) -> Column:
    value, left_context = span.value, span.before

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def score_proximity(cues: str) -> Column:
        """Score the nearest preceding cue: 0 if there is none, up to the context length if it adjoins the span."""
        return length(
            regexp_extract(left_context, rf"(?isu)^.*(?<!\p{{L}})(?:{cues})\p{{L}}*", 0)
        )

    cue_score = coalesce(
        *(
            when(span.generator == i, score_proximity(gen.cues))
            for i, gen in enumerate(GENERATORS)
            if gen.cues
        )
    )
    groups = regexp_extract_all(value, lit("[0-9A-Za-z]+"), 0)
    features = {
        "generator": span.generator,
        "characters": length(value),
        "digits": count_matches("[0-9]"),
        "capitals": count_matches("[A-Z]"),
        "beyond_hex": count_matches("[G-Zg-z]"),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "parts": size(groups),
        "first_part": length(try_element_at(groups, lit(1))),
        "last_part": length(try_element_at(groups, lit(-1))),
        "dialling_prefix": value.rlike("^[(0]"),
        "key_prefix": value.rlike("^(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|[sr]k[_-])"),
        "checksum": _is_iban(value),
        "cue": cue_score,
        "cue_lead": cue_score - score_proximity(_NON_PII_CUES),
        "assigned": left_context.rlike("""[:=]\\W{0,4}$"""),
        "amount": left_context.rlike("(?<![$])[$€£] ?$")
        | span.after.rlike(_UNITS_PATTERN),
        "fragment": left_context.rlike("[0-9][.,:/-]$")
        | span.after.rlike("^[.,:/-][0-9]"),
    }
    return struct(
        *(
            coalesce(feature.cast("int"), lit(0)).alias(name)
            for name, feature in features.items()
        )
    )
