"""Format-preserving pseudonymisation of PII, using only built-in Spark functions.

Each value is matched by regex, validated, and parsed into an array of mixed-radix symbols. A keyed
Feistel network encrypts the array, and the result is formatted in the original layout with
recomputed check digits. A pseudonym is therefore a valid value of the same kind, equal values map
to equal pseudonyms across documents and formats, distinct values never collide, and anyone with
the secret can reverse the mapping.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    element_at,
    forall,
    format_string,
    get,
    left,
    lit,
    lower,
    overlay,
    pmod,
    printf,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

_FEISTEL_ROUNDS = 10

# Do not match inside a longer word or a longer dotted or hyphenated number.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9][.-])"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|[.-][0-9])|(?=T[0-9]{2}:))"

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_MONTHS = (
    "January February March April May June July August September October November December"
).split()

# The years 1900 to 2099 contain exactly 17 * 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Formats with the same ``kind`` share a permutation.

    ``read`` parses a match into an array of ``symbol`` and ``radix`` structs, or null if invalid.
    ``write`` formats an array of new symbols in the match's layout. Every match of ``pattern`` must
    contain a digit or an @.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = split(text, pattern)
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _symbol_struct(symbol: Column, radix: Column | int) -> Column:
    return struct(
        symbol.cast("int").alias("symbol"), lit(radix).cast("int").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return _extract_all(value, "[0-9]").cast("array<int>")


def _inner_digit_symbols(
    value: Column, skip_first: Column | int, skip_last: int = 0
) -> Column:
    """Return symbol structs for all digits but the first ``skip_first`` and last ``skip_last``."""
    inner_digits = F.slice(
        _extract_digits(value),
        skip_first + 1,
        size(_extract_digits(value)) - skip_first - skip_last,
    )
    return transform(inner_digits, lambda digit: _symbol_struct(digit, 10))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_end: Column) -> Column:
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return when(index_from_end % 2 == 1, doubled).otherwise(digit)

    return (
        aggregate(
            transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _parse_card(value: Column) -> Column:
    return when(
        _luhn_remainder(_extract_digits(value)) == 0, _inner_digit_symbols(value, 1, 1)
    )


def _format_card(value: Column, symbols: Column) -> Column:
    """Keep the first digit and recompute the check digit to preserve the Luhn remainder."""
    payload = concat(F.slice(_extract_digits(value), 1, 1), symbols)
    luhn_delta = _luhn_remainder(_extract_digits(value)) - _luhn_remainder(
        array_append(payload, 0)
    )
    return _replace_matches(
        value, "[0-9]", array_append(payload, pmod(luhn_delta, lit(10)))
    )


def _dialling_prefix_length(value: Column) -> Column:
    """Return the number of leading country or zone code digits, which are left unchanged."""
    return (
        when(value.rlike(r"^\+[17]|^1[ .-]"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(0)
    )


def _format_phone(value: Column, symbols: Column) -> Column:
    prefix = F.slice(_extract_digits(value), 1, _dialling_prefix_length(value))
    return _replace_matches(value, "[0-9]", concat(prefix, symbols))


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(_extract_all(rotated, "[A-Z0-9]"), lit(0), update_remainder)


def _parse_iban(value: Column) -> Column:
    is_valid = (_iban_remainder(value) == 1) & value.substr(3, 2).between("02", "98")
    return when(is_valid, _inner_digit_symbols(value, 2))


def _format_iban(value: Column, symbols: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return _let(
        _replace_matches(value, "[0-9]", concat(lit([0, 0]), symbols)), set_check_digits
    )


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN. Valid areas are 001 to 899 except 666; groups and serials start at 1."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbol_structs = array(
        _symbol_struct(area - 1 - (area > 666).cast("int"), 898),
        _symbol_struct(group - 1, 99),
        _symbol_struct(serial - 1, 9999),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        symbol_structs,
    )


def _format_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _octet_lower_bound(octet: Column) -> Column:
    return element_at(lit([0, 10, 100]), F.length(octet))


def _parse_ipv4(value: Column) -> Column:
    """Parse an IPv4 address so that each octet keeps its digit count: 0-9, 10-99 or 100-255."""

    def parse_octet(octet: Column) -> Column:
        radix = element_at(lit([10, 90, 156]), F.length(octet))
        return _symbol_struct(octet.cast("int") - _octet_lower_bound(octet), radix)

    octets = split(value, r"\.")
    is_valid = forall(
        octets, lambda octet: octet.cast("int").between(_octet_lower_bound(octet), 255)
    )
    return when(is_valid, transform(octets, parse_octet))


def _format_ipv4(value: Column, symbols: Column) -> Column:
    octets = zip_with(
        split(value, r"\."),
        symbols,
        lambda octet, symbol: _octet_lower_bound(octet) + symbol,
    )
    return array_join(octets.cast("array<string>"), ".")


_LOCAL_PART_CHAR_PATTERN = "[A-Za-z0-9](?=[^@]*@)"


def _parse_email(value: Column) -> Column:
    """Parse the local part so that digits map to digits and letters to letters.

    The domain and accented letters are left unchanged.
    """

    def parse_character(character: Column) -> Column:
        code = F.ascii(lower(character))
        letter = _symbol_struct(code - ord("a"), len(_ALPHABET))
        return when(code >= ord("a"), letter).otherwise(
            _symbol_struct(code - ord("0"), 10)
        )

    return transform(_extract_all(value, _LOCAL_PART_CHAR_PATTERN), parse_character)


def _format_email(value: Column, symbols: Column) -> Column:
    def format_character(original: Column, symbol: Column) -> Column:
        base_code = (
            when(original >= "a", ord("a"))
            .when(original >= "A", ord("A"))
            .otherwise(ord("0"))
        )
        return char(base_code + symbol)

    characters = zip_with(
        _extract_all(value, _LOCAL_PART_CHAR_PATTERN), symbols, format_character
    )
    return _replace_matches(value, _LOCAL_PART_CHAR_PATTERN, characters)


def _build_date_format(layout: str) -> PiiFormat:
    """Build a format for dates in 1900-2099 from a layout of Y, M (or N for month name) and D."""
    month_pattern = "|".join(f"{month[:3]}(?:{month[3:]})?" for month in _MONTHS)
    patterns = {
        "Y": "(?:19|20)[0-9]{2}",
        "M": "[0-9]{1,2}",
        "N": f"(?:{month_pattern})",
        "D": "[0-9]{1,2}",
    }
    field_order = [letter for letter in layout if letter in patterns]
    field_pattern = "[A-Za-z]+|[0-9]+"

    def extract_fields(value: Column) -> dict[str, Column]:
        return {
            letter: _extract_all(value, field_pattern)[i]
            for i, letter in enumerate(field_order)
        }

    def parse_date(value: Column) -> Column:
        fields = extract_fields(value)
        if "N" in fields:
            short_names = lit([month[:3] for month in _MONTHS])
            fields["M"] = array_position(short_names, fields["N"].substr(1, 3)).cast(
                "string"
            )
        parsed_date = concat_ws("-", fields["Y"], fields["M"], fields["D"]).try_cast(
            "date"
        )
        low_radix, high_radix = _DAY_RADICES
        return _let(
            datediff(parsed_date, lit(_MIN_DATE)),
            lambda n: when(
                n.isNotNull(),
                array(
                    _symbol_struct(n % low_radix, low_radix),
                    _symbol_struct(n / low_radix, high_radix),
                ),
            ),
        )

    def format_date(value: Column, symbols: Column) -> Column:
        new_date = date_add(lit(_MIN_DATE), symbols[0] + symbols[1] * _DAY_RADICES[0])
        # Match the input's zero-padding. If ambiguous, pad numeric dates but not those with a month name.
        is_padded = (
            value.rlike(r"\b0") if "N" in field_order else ~value.rlike(r"\b[0-9]\b")
        )
        number_format = when(is_padded, "%02d").otherwise("%d")
        month_name = element_at(lit(_MONTHS), F.month(new_date))
        new_fields = {
            "Y": year(new_date).cast("string"),
            "M": printf(number_format, F.month(new_date)),
            "N": when(value.rlike("[a-z]{3}|May"), month_name).otherwise(
                month_name.substr(1, 3)
            ),
            "D": printf(number_format, day(new_date)),
        }
        return _replace_matches(
            value, field_pattern, array(*[new_fields[letter] for letter in field_order])
        )

    return PiiFormat(
        "date",
        "".join(patterns.get(letter, letter) for letter in layout),
        parse_date,
        format_date,
    )


EMAIL = PiiFormat(
    "email",
    r"[\p{IsLatin}0-9][\p{IsLatin}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    _parse_email,
    _format_email,
)
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
    _parse_iban,
    _format_iban,
)
_CARD_DIGITS = r"(?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})"
# Exclude ISBNs and epoch timestamps (leading 1), even if they pass the Luhn check.
CARD = PiiFormat(
    "card", rf"(?!97[89]\d{{10}}\b)[2-9]{_CARD_DIGITS}", _parse_card, _format_card
)
SSN = PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _parse_ssn, _format_ssn)
IPV4 = PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ipv4, _format_ipv4)
PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+1(?:[ -]?\d){10}|\+[2-9](?:[ -]?\d){7,14}",
    lambda value: _inner_digit_symbols(value, _dialling_prefix_length(value)),
    _format_phone,
)
# Slash-separated dates are parsed month first, falling back to day first if that is invalid.
DATES = tuple(
    map(_build_date_format, ("Y[-/]M[-/]D", "M/D/Y", "D[./]M[./]Y", "N D, Y", "D N Y"))
)

FORMATS = (EMAIL, IBAN, CARD, SSN, IPV4, PHONE, *DATES)

# Matches any card-like number without a Luhn check. Add it to FORMATS to replace mistyped cards too.
UNCHECKED_CARD = replace(
    CARD,
    pattern=rf"\d{_CARD_DIGITS}",
    read=lambda value: _inner_digit_symbols(value, 1, 1),
)


def pseudonymize_text(
    text: Column | str,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    restore: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of the replaced values.

    Values that fail validation and all other text are left unchanged. A null text stays null and
    has no kinds. ``restore`` maps pseudonyms back to the original values, though a date may be
    formatted differently. A key derived from the secret appears in the query plan, so treat event
    logs as being as sensitive as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    text = col(text) if isinstance(text, str) else text
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    kinds = lit([fmt.kind for fmt in formats])

    def parse_match(value: Column) -> Column:
        """Return the match with the index and symbol structs of the first format that accepts it."""
        candidates = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.read(value))
            for fmt in formats
        ]
        indexed_candidates = transform(
            array(*candidates),
            lambda symbol_structs, i: struct(
                i.alias("form"), symbol_structs.alias("places")
            ),
        )
        first_valid = get(
            F.filter(
                indexed_candidates, lambda candidate: candidate["places"].isNotNull()
            ),
            0,
        )
        return struct(value.alias("value"), first_valid.alias("reading"))

    def build_replacement(match: Column) -> Column:
        value = match["value"]
        format_index = match["reading"]["form"]
        symbol_structs = match["reading"]["places"]

        def format_symbols(symbols: Column) -> Column:
            return coalesce(
                *[
                    when(format_index == i, fmt.write(value, symbols))
                    for i, fmt in enumerate(formats)
                ]
            )

        permuted = _feistel_permute(
            symbol_structs, concat_ws("|", lit(key), kinds[format_index]), restore
        )
        return when(format_index.isNotNull(), _let(permuted, format_symbols)).otherwise(
            value
        )

    def build_result(new_text: Column, matched_kinds: Column) -> Column:
        return struct(new_text.alias("text"), matched_kinds.alias("kinds"))

    def apply_replacements(matches: Column) -> Column:
        matched_kinds = array_compact(
            transform(matches, lambda match: kinds[match["reading"]["form"]])
        )
        return build_result(
            _replace_matches(text, pattern, transform(matches, build_replacement)),
            matched_kinds,
        )

    replaced = _let(
        transform(_extract_all(text, pattern), parse_match), apply_replacements
    )
    unchanged = build_result(text, array().cast("array<string>"))
    return _let(
        text.rlike("[0-9@]"),
        lambda may_have_pii: when(may_have_pii, replaced).otherwise(unchanged),
    )


def pseudonymize_documents(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise the ``text`` column and recompute ``n_chars`` if it is present.

    No rows are dropped or shuffled, and no other column is read or modified.
    """
    result = docs.withColumn("text", pseudonymize_text("text", secret, formats)["text"])
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", coalesce(length, "n_chars"))
    return result


def _feistel_permute(symbol_structs: Column, key: Column, decrypt: bool) -> Column:
    """Encrypt or decrypt symbols with a Feistel network whose halves are the even and odd positions.

    In each round, the keyed SHA-256 digest of one half shifts every symbol of the other half.
    """
    radices = symbol_structs["radix"]
    rounds = list(range(_FEISTEL_ROUNDS))

    def apply_round(symbols: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            symbols, lambda _, position: (position + round_index) % 2 == 1
        )
        hash_inputs = [
            part.cast("string") for part in (radices, round_index, fixed_half)
        ]

        def shift_half(digest: Column) -> Column:
            def shift_symbol(symbol: Column, position: Column) -> Column:
                offset = pmod(xxhash64(digest, position), radices[position]).cast("int")
                shifted = pmod(
                    symbol - offset if decrypt else symbol + offset, radices[position]
                )
                return when((position + round_index) % 2 == 0, shifted).otherwise(
                    symbol
                )

            return transform(symbols, shift_symbol)

        return _let(sha2(concat_ws("|", key, *hash_inputs), 256), shift_half)

    return aggregate(
        lit(rounds[::-1] if decrypt else rounds), symbol_structs["symbol"], apply_round
    )
