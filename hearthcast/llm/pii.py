"""Format-preserving PII pseudonymization using only native column expressions.

Candidates are matched by regex, validated by checksum or date parsing, and replaced using a keyed
permutation of all valid values in that format. Card numbers and dates remain valid, equal values map to
the same pseudonym in every document, and distinct values never collide. There is no lookup table, so no
shuffle is needed. Pseudonyms have the same length as the original values, which preserves offsets.

Names and postal addresses have no fixed format and are not detected. Anyone with access to the secret,
or to the query plan containing the derived keys, can restore the original values.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.columns import let, find_matches
from hearthcast.llm.feistel import Feistel

# The 73,049 days from 1900 to 2099 are encoded as two-digit mixed-radix numbers with these bases.
_FIRST_DAY = "1900-01-01"
_DAY_BASES = [17, 4297]

# The lookahead skips plain words, which make up most of the text, in one step. A date may be followed by a time.
_VALUE_START = r"(?<![A-Za-z0-9])(?!\p{L}{0,19}+[.,]?\s)"
_VALUE_END = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_PREFIX = "(?:AKIA|gh[opsu]_|sk-|[sp]k_live_)"


class PiiFormat(NamedTuple):
    """A PII type and its regex. ``rewrite`` returns the pseudonym for a match, or null if the match is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Feistel], Column]


def _replace_all(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace all regex matches, using ``rewrite`` to map the array of matches to an array of replacements."""
    return _splice(text, pattern, let(find_matches(text, pattern), rewrite))


def _splice(text: Column, pattern: str, replacements: Column) -> Column:
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda part, repl: F.concat_ws("", part, repl.cast("string")),
    )
    return F.array_join(parts, "")


def _rewrite_alphanumeric(
    value: Column, cipher: Feistel, head: str = "", tail: str = ""
) -> Column:
    """Map digits to digits and ASCII letters to same-case letters, preserving the ``head`` and ``tail`` matches."""

    def rewrite(chars: Column) -> Column:
        def ascii_offset(char: Column) -> Column:
            return (
                F.when(char >= "a", ord("a"))
                .when(char >= "A", ord("A"))
                .otherwise(ord("0"))
            )

        digits = F.transform(chars, lambda char: F.ascii(char) - ascii_offset(char))
        bases = F.transform(chars, lambda char: F.when(char >= "A", 26).otherwise(10))
        return F.zip_with(
            chars,
            cipher.permute(digits, bases),
            lambda char, digit: F.char(ascii_offset(char) + digit),
        )

    prefix, body, suffix = (
        F.regexp_extract(value, f"^({head})(.*?)({tail})$", group)
        for group in (1, 2, 3)
    )
    return F.concat(prefix, _replace_all(body, "[A-Za-z0-9]", rewrite), suffix)


def _rewrite_hex(value: Column, cipher: Feistel) -> Column:
    def rewrite(chars: Column) -> Column:
        digits = F.transform(chars, lambda char: F.conv(char, 16, 10))
        permuted = cipher.permute(digits, F.array_repeat(F.lit(16), F.size(chars)))
        return F.transform(permuted, lambda digit: F.lower(F.hex(digit)))

    return _replace_all(value, "[0-9a-f]", rewrite)


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(digits.cast("array<int>")), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _rewrite_card_number(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def rewrite(digits: Column) -> Column:
        n_inner_digits = F.size(digits) - 2
        permuted = cipher.permute(
            F.slice(digits, 2, n_inner_digits),
            F.array_repeat(F.lit(10), n_inner_digits),
        )
        payload = F.array_prepend(permuted, digits[0].cast("int"))
        return let(
            payload,
            lambda arr: F.array_append(
                arr, F.pmod(-_luhn_remainder(F.array_append(arr, 0)), 10)
            ),
        )

    return F.when(
        _luhn_remainder(find_matches(value, r"\d")) == 0,
        _replace_all(value, r"\d", rewrite),
    )


def _rewrite_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        def mod97_step(acc: Column, char: Column) -> Column:
            return (
                acc * F.when(char >= "A", 100).otherwise(10)
                + F.conv(char, 36, 10).cast("int")
            ) % 97

        remainder = F.aggregate(
            find_matches(F.concat(bban, country, F.lit("00")), r"\w"),
            F.lit(0),
            mod97_step,
        )
        return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return F.when(
        build_iban(account) == value,
        let(_rewrite_alphanumeric(account, cipher), build_iban),
    )


def _rewrite_ssn(value: Column, cipher: Feistel) -> Column:
    """Map an SSN to a valid pseudonym: area 001 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(arr: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            arr[0] + F.when(arr[0] >= 665, 2).otherwise(1),
            arr[1] + 1,
            arr[2] + 1,
        )

    return let(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)


def _rewrite_ip_address(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count: 0 to 9, 10 to 99 or 100 to 255."""

    def rewrite(octets: Column) -> Column:
        def lookup_by_width(values: list[int]) -> Column:
            return F.transform(octets, lambda octet: F.lit(values)[F.length(octet) - 1])

        minimums = lookup_by_width([0, 10, 100])
        digits = F.zip_with(
            octets, minimums, lambda octet, low: octet.cast("int") - low
        )
        return F.zip_with(
            cipher.permute(digits, lookup_by_width([10, 90, 156])),
            minimums,
            lambda digit, low: digit + low,
        )

    return _replace_all(value, r"\d+", rewrite)


def date_format(layout: str) -> PiiFormat:
    """Build a ``PiiFormat`` for dates from 1900 to 2099 in a layout made of ``yyyy``, ``MM`` and ``dd``.

    A given date maps to the same replacement date in every layout.
    """
    fields = {"yyyy": r"(?:19|20)\d\d", "MM": r"[01]\d", "dd": r"[0-3]\d"}

    def rewrite(value: Column, cipher: Feistel) -> Column:
        first_day = F.lit(_FIRST_DAY).cast("date")
        base = _DAY_BASES[1]
        year, month, day = (
            F.substring(value, layout.index(field) + 1, len(field)) for field in fields
        )
        day_offset = F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), first_day
        )
        permuted = cipher.permute(
            F.array(F.floor(day_offset / base), day_offset % base), F.lit(_DAY_BASES)
        )
        new_date = let(
            permuted, lambda digits: F.date_add(first_day, digits[0] * base + digits[1])
        )
        return F.when(day_offset.isNotNull(), F.date_format(new_date, layout))

    return PiiFormat(
        "date",
        re.sub("|".join(fields), lambda match: fields[match[0]], re.escape(layout)),
        rewrite,
    )


# If multiple patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        partial(_rewrite_alphanumeric, tail=r"\.[A-Za-z]+"),
    ),
    PiiFormat("secret", "[0-9a-f]{32,128}+", _rewrite_hex),
    PiiFormat(
        "secret",
        _KEY_PREFIX + "[A-Za-z0-9]{16,128}+",
        partial(_rewrite_alphanumeric, head=_KEY_PREFIX),
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
        _rewrite_card_number,
    ),
    PiiFormat("ssn", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", _rewrite_ssn),
    PiiFormat(
        "ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _rewrite_ip_address
    ),
    *map(date_format, ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+[1-9](?:\d{7,14}|\d{0,2}[ .-](?:\(\d{1,4}\)|\d{1,4})(?:[ .-]\d{2,8}){1,4})",
        partial(_rewrite_alphanumeric, head=r"\+\d{1,3}(?!\d)|\+\d|"),
    ),
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize PII in ``text``, adding ``pii_kinds`` (the replaced types, in text order) and the count ``n_pii``.

    Rows are processed independently, so duplicate rows get identical results and empty input gives empty
    output. Null and empty texts are unchanged and have no matches. Existing ``pii_kinds`` and ``n_pii``
    columns are overwritten; all other columns are passed through.
    """
    rewritten = _rewrite_pii(F.col("text"), Feistel(secret), formats)
    # Wrap the struct in a generator so it is evaluated once rather than once per field access.
    rewritten_df = docs.select(
        F.struct("*").alias("row"), F.explode(F.array(rewritten)).alias("new")
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("new.text"))
        .withField("pii_kinds", F.col("new.kinds"))
    )
    return rewritten_df.select(
        updated_row.withField("n_pii", F.size("new.kinds").cast("long")).alias("row")
    ).select("row.*")


def pseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return the text column with PII replaced by pseudonyms."""
    return _rewrite_pii(text, Feistel(secret), formats)["text"]


def restore_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Restore text that was pseudonymized with the same secret and formats."""
    return _rewrite_pii(text, Feistel(secret, backwards=True), formats)["text"]


def _rewrite_pii(text: Column, cipher: Feistel, formats: Sequence[PiiFormat]) -> Column:
    """Return a struct with the rewritten ``text`` and the ``kinds`` of the replaced values."""
    if not cipher.key:
        raise ValueError("The secret must not be empty.")
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    pattern = f"{_VALUE_START}(?:{alternatives}){_VALUE_END}"

    def build_finding(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            pseudonym = fmt.rewrite(value, cipher.for_domain(fmt.kind))
            finding = F.struct(
                F.lit(fmt.kind).alias("kind"),
                value.alias("value"),
                pseudonym.alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), finding)

        return F.coalesce(*map(try_format, formats))

    def apply_replacements(findings: Column) -> Column:
        kinds = F.filter(findings, lambda finding: finding["pseudonym"].isNotNull())[
            "kind"
        ]
        replacements = F.transform(
            findings, lambda finding: F.coalesce(finding["pseudonym"], finding["value"])
        )
        new_text = F.when(
            F.size(kinds) > 0, _splice(text, pattern, replacements)
        ).otherwise(text)
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    return let(
        F.transform(find_matches(F.coalesce(text, F.lit("")), pattern), build_finding),
        apply_replacements,
    )
