"""PII formats: the regex pattern, validator and format-preserving permutation for each type.

A pseudonym keeps the length, separators and character classes of the original value, and is also
valid. It is therefore detected the same way, and all formattings of a value get the same pseudonym.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let
from ledgerloom.llm.feistel import FeistelCipher

# The first and last character of each alphabet within which characters are permuted: digits, Latin,
# Greek, Cyrillic, Hebrew, Arabic and Devanagari; then kana, Han and Hangul, written without spaces.
_SPACED_ALPHABETS = (
    "09 az AZ ÀÖ ØÞ ßö øÿ Āɏ ΑΡ ΣΩ άώ ЀЏ АЯ ая ѐџ את ءغ في ऄह ाॏ".split()
)
_UNSPACED_ALPHABETS = "ぁゖ ァヺ 一鿿 가힣".split()
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_FIRST_YEAR, _YEARS = 1900, 200
# At most one date in 25 has to be permuted again, so cycle walking stays well below this limit.
_MAX_CYCLE_WALK_STEPS = 32


class PiiFormat(NamedTuple):
    """A type of PII. `rewrite` permutes a match of `pattern` that passes `is_valid`.

    `telltale` is a cheaper prefilter regex; only texts that match it are searched. If `may_overrun`
    is set, a match can extend past the end of the value, so its prefixes are also candidates.
    `doubt` is a score penalty used when resolving overlapping candidates.
    """

    name: str
    pattern: str
    telltale: str
    rewrite: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    may_overrun: bool = False
    doubt: Callable[[Column], Column] = lambda value: F.lit(0)


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_ints(value: Column, pattern: str = r"\d+") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of `pattern` in `value` with `replacements`, in order."""

    def append_replacement(prefix: Column, replacement: Column) -> Column:
        return F.concat_ws("", prefix, replacement.cast("string"))

    return F.array_join(
        F.zip_with(F.split(value, pattern), replacements, append_replacement), ""
    )


def _to_regex_ranges(alphabets: list[str]) -> str:
    return "".join(map("-".join, alphabets))


_SPACED = _to_regex_ranges(_SPACED_ALPHABETS)
_UNSPACED = _to_regex_ranges(_UNSPACED_ALPHABETS)


def _permute_within_classes(
    numbers: Column, classes: list[range], permute: FeistelCipher
) -> Column:
    """Permute an array of numbers, keeping each within its own range from `classes`."""
    class_ranges = F.lit([[r.start, len(r)] for r in classes])

    def find_range(number: Column) -> Column:
        return F.filter(class_ranges, lambda r: (number - r[0]).between(0, r[1] - 1))[0]

    def permute_in_ranges(ranges: Column) -> Column:
        digits = F.zip_with(numbers, ranges, lambda number, r: number - r[0])
        permuted = let(
            F.transform(ranges, lambda r: r[1]),
            lambda radices: permute(digits, radices),
        )
        return F.zip_with(permuted, ranges, lambda digit, r: digit + r[0])

    return let(F.transform(numbers, find_range), permute_in_ranges)


def _permute_trailing_digits(
    digits: Column, prefix_length: Column, permute: FeistelCipher
) -> Column:
    """Permute an array of decimal digits, leaving the first `prefix_length` unchanged."""
    tail_length = F.size(digits) - prefix_length
    tail = permute(
        F.slice(digits, prefix_length + 1, tail_length),
        F.array_repeat(F.lit(10), tail_length),
    )
    return F.concat(F.slice(digits, 1, prefix_length), tail)


def _permute_characters(value: Column, permute: FeistelCipher) -> Column:
    """Permute digits and letters within their alphabet and case, preserving other characters."""

    def to_char(code_point: Column) -> Column:
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")

    char_pattern = f"[{_SPACED}{_UNSPACED}]"
    alphabets = [
        range(ord(first), ord(last) + 1)
        for first, last in _SPACED_ALPHABETS + _UNSPACED_ALPHABETS
    ]
    code_points = F.transform(
        _extract_matches(value, char_pattern), lambda char: F.ascii(char)
    )
    permuted = _permute_within_classes(code_points, alphabets, permute)
    return _replace_matches(value, char_pattern, F.transform(permuted, to_char))


def _luhn_check_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, digit).otherwise(
            2 * digit + (digit > 4).cast("int")
        )

    terms = F.transform(F.reverse(payload), luhn_term)
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10))


def _is_valid_card(value: Column) -> Column:
    return _luhn_check_digit(_extract_ints(value, r"\d(?!$)")) == F.right(
        value, F.lit(1)
    ).cast("int")


def _permute_card(value: Column, permute: FeistelCipher) -> Column:
    """Permute a card number, keeping the leading network digit and recomputing the check digit."""
    permuted = _permute_trailing_digits(
        _extract_ints(value, r"\d(?!$)"), F.lit(1), permute
    )
    return _replace_matches(
        value,
        r"\d",
        let(
            permuted,
            lambda payload: F.array_append(payload, _luhn_check_digit(payload)),
        ),
    )


def _card_penalty(value: Column) -> Column:
    """Return the score penalty for an unlikely card number.

    Most cards start with 3 to 6, and a fifth digit group is more likely to be the security code.
    """
    has_unusual_prefix = ~F.left(value, F.lit(1)).between("3", "6")
    return has_unusual_prefix.cast("int") + F.when(F.length(value) > 19, 6).otherwise(0)


def _format_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    characters = _extract_matches(F.concat(account, country, F.lit("00")), r"\S")
    check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
    return F.format_string("%s%02d%s", country, check_digits, account)


def _is_valid_iban(value: Column) -> Column:
    """Validate the check digits and, if the country is known, the length."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))
    expected_lengths = (
        F.when(F.lit(codes).contains(country), n) for n, codes in IBAN_COUNTRIES.items()
    )
    length = F.length(F.replace(value, F.lit(" ")))
    has_valid_length = F.coalesce(*expected_lengths, length) == length
    return has_valid_length & (_format_iban(country, account) == value)


def _permute_iban(value: Column, permute: FeistelCipher) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the two check digits."""
    account = _permute_characters(F.substr(value, F.lit(5)), permute)
    return let(
        account, lambda permuted: _format_iban(F.left(value, F.lit(2)), permuted)
    )


def _permute_phone(value: Column, permute: FeistelCipher) -> Column:
    """Permute a phone number, keeping the country code.

    The preserved prefix is the leading 1 of a North American number, else the first three digits.
    """
    digits = _extract_ints(value, r"\d")
    prefix_length = F.when(value.rlike(r"^\+[2-9]"), 3).otherwise(F.size(digits) - 10)
    return _replace_matches(
        value, r"\d", _permute_trailing_digits(digits, prefix_length, permute)
    )


def _is_valid_ssn(value: Column) -> Column:
    """Check that no field is zero and that the area number is below 900 and not 666."""
    return ~value.rlike(r"\b0+\b|^666|^9")


def _permute_ssn(value: Column, permute: FeistelCipher) -> Column:
    area, group, serial = (_extract_ints(value)[i] for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(permute(digits, F.lit([898, 99, 9999])), format_ssn)


def _permute_ip_address(value: Column, permute: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octet_ranges = [range(10), range(10, 100), range(100, 256)]
    return _replace_matches(
        value,
        r"\d+",
        _permute_within_classes(_extract_ints(value), octet_ranges, permute),
    )


def _date_field_order(value: Column) -> Column:
    """Infer the field order of a date: "ymd", "mdy" or "dmy".

    When the year comes last, slashes imply month first and other separators imply day first, unless
    the month would then exceed 12.
    """
    first, second = (_extract_ints(value)[i] for i in range(2))
    is_month_first = (second > 12) | (value.contains("/") & (first <= 12))
    return (
        F.when(first >= _FIRST_YEAR, "ymd").when(is_month_first, "mdy").otherwise("dmy")
    )


def _parse_date_fields(value: Column) -> Column:
    def to_ymd(field_order: Column) -> Column:
        return F.array(
            *(_extract_ints(value)[F.instr(field_order, code) - 1] for code in "ymd")
        )

    return let(_date_field_order(value), to_ymd)


def _is_valid_date(fields: Column) -> Column:
    return F.array_join(fields.cast("array<string>"), "-").try_cast("date").isNotNull()


def _permute_date(value: Column, permute: FeistelCipher) -> Column:
    """Permute a date, preserving the digit count of each field and any day/month ambiguity.

    An invalid result such as June 31 is permuted again until it is valid (cycle walking), which
    keeps the mapping one-to-one.
    """
    classes = [
        range(1, 10),
        range(10, 13),
        range(13, 32),
        range(_FIRST_YEAR, _FIRST_YEAR + _YEARS),
    ]

    def cycle_walk(fields: Column, step: Column) -> Column:
        next_fields = _permute_within_classes(fields, classes, permute)
        return F.when((step > 0) & _is_valid_date(fields), fields).otherwise(
            next_fields
        )

    def format_date(fields: Column) -> Column:
        def format_field(code: Column, original: Column) -> Column:
            field = fields[F.position(code, F.lit("ymd")) - 1]
            return F.lpad(field.cast("string"), F.length(original), "0")

        field_codes = _extract_matches(_date_field_order(value), ".")
        return _replace_matches(
            value,
            r"\d+",
            F.zip_with(field_codes, _extract_matches(value, r"\d+"), format_field),
        )

    return F.aggregate(
        F.lit(list(range(_MAX_CYCLE_WALK_STEPS))),
        _parse_date_fields(value),
        cycle_walk,
        format_date,
    )


def _permute_email(value: Column, permute: FeistelCipher) -> Column:
    """Permute the local part of an email address, keeping the domain."""
    local_part = _permute_characters(F.substring_index(value, "@", 1), permute)
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _permute_access_key(value: Column, permute: FeistelCipher) -> Column:
    """Permute an access key, keeping the four-letter prefix that identifies the key type."""
    permuted = _permute_characters(F.substr(value, F.lit(5)), permute)
    return F.concat(F.left(value, F.lit(4)), permuted)


_OCTET = r"(?:0|[1-9]\d{0,2})"
_YEAR = r"(?:19|20)\d\d"
_EMAIL_LOCAL_CHAR = f"[{_SPACED}_.%+-]"
_PASSWORD = "(?i:password|passwd|passphrase|pwd)"
_TOKEN = "(?i:secret|token|api[_-]?key)"
_IS, _EQUALS = (
    rf"""["']?[ \t]{{0,4}}{separator}[ \t]{{0,4}}""" for separator in ("[=:]", "=")
)
_TOKEN_VALUE = r"[\w+/-]{8}[\w+/.-]*+"

# If candidates from several formats cover the same characters, the earliest format takes priority.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++|(?<![{_UNSPACED}])[{_UNSPACED}]++)"
        rf"@[{_SPACED}{_UNSPACED}-]++\.(?:[{_SPACED}.-]*(?!\d)[{_SPACED}]|[{_UNSPACED}])",
        "@",
        _permute_email,
    ),
    PiiFormat("access_key", "AKIA[0-9A-Z]{16}", "AKIA", _permute_access_key),
    PiiFormat(
        "secret",
        rf"""(?<={_PASSWORD}{_IS}")[^"\n]++(?=")"""
        rf"""|(?<={_PASSWORD}{_IS}["']?)[^\s"'{_UNSPACED}][^\s{_UNSPACED}]{{3,}}+"""
        rf"""|(?<={_TOKEN}{_EQUALS}["']?){_TOKEN_VALUE}"""
        # Text after a colon is more likely prose than a secret, unless it contains a digit.
        rf"""|(?<={_TOKEN}{_IS}["']?)(?=[\w+/.-]*\d){_TOKEN_VALUE}""",
        rf"[=:](?<=(?:{_PASSWORD}|{_TOKEN}){_IS})",
        _permute_characters,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?=.{14})(?: [0-9A-Z]{4}){2,7} [0-9A-Z]{1,4})",
        r"[A-Z]{2}\d\d",
        _permute_iban,
        _is_valid_iban,
        may_overrun=True,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        r"\d\.\d",
        _permute_ip_address,
        lambda value: F.array_max(_extract_ints(value)) <= 255,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}",
        r"\d{4}[ -]?\d{4}",
        _permute_card,
        _is_valid_card,
        may_overrun=True,
        doubt=_card_penalty,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", r"-\d{4}", _permute_ssn, _is_valid_ssn),
    PiiFormat(
        "date",
        "|".join(
            rf"{_YEAR}{separator}\d\d?{separator}\d\d?|\d\d?{separator}\d\d?{separator}{_YEAR}"
            for separator in ("-", "/", r"\.")
        ),
        _YEAR,
        _permute_date,
        lambda value: _is_valid_date(_parse_date_fields(value)),
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        r"|\+[2-9](?:[ -]?\d){7,14}",
        r"\+\d|\d{3}[ .-]\d{4}",
        _permute_phone,
        may_overrun=True,
    ),
)
