"""PII formats, each defining how to detect a value, validate it, encode it as symbols and rebuild it from new symbols.

Patterns match only a value's structure, which pseudonymisation preserves, so pseudonyms are detected and parsed in the
same way as the original values.
"""

import string
from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions.columns import literal_array
from farpoint.llm.feistel import MAX_SYMBOLS, let


def find_all(text: Column, pattern: str) -> Column:
    """Return an array of all matches of `pattern` in `text`."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_each(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th element of `replacements`."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(segments, "")


def _extract_digits(value: Column) -> Column:
    return find_all(value, r"\d").cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return find_all(value, r"\d+").cast("array<int>")


class PiiFormat(ABC):
    """Base class for PII formats.

    Values of the same `kind` share a permutation, so a value maps to the same pseudonym regardless of formatting.
    """

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Return whether a value that matches the pattern also passes the format's validation rules."""
        return F.lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the sensitive part of a valid value as an array of ints."""

    def radices(self, value: Column) -> Column:
        """Return the radix (number of possible values) of each symbol."""
        return F.array_repeat(F.lit(10), F.size(self.symbols(value)))

    @abstractmethod
    def written(self, value: Column, symbols: Column) -> Column:
        """Build a valid value from `symbols`, preserving the formatting of `value`."""


class Email(PiiFormat):
    """Email addresses.

    The local part keeps its length, case and punctuation. The domain and letters outside `_ALPHABETS` are unchanged.
    """

    kind = "email"
    pattern = rf"[\pL\pN][\pL\pN._%+-]{{0,{MAX_SYMBOLS - 1}}}+@(?:[\pL\pN-]{{1,63}}\.){{1,9}}\pL+"
    # Each character is substituted within its own alphabet: digits, ASCII letters or accented Latin-1 letters.
    _ALPHABETS = (
        string.digits,
        string.ascii_lowercase,
        "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    )

    def _mailbox(self, value: Column) -> Column:
        return find_all(F.substring_index(value, "@", 1), ".")

    def _alphabet(self, char: Column) -> Column:
        matches = F.filter(
            literal_array(self._ALPHABETS, "string"),
            lambda alphabet: alphabet.contains(F.lower(char)),
        )
        return F.get(matches, 0)

    def symbols(self, value):
        return F.transform(
            self._mailbox(value),
            lambda c: F.nvl(F.instr(self._alphabet(c), F.lower(c)) - 1, F.lit(0)),
        )

    def radices(self, value):
        return F.transform(
            self._mailbox(value),
            lambda char: F.nvl(F.length(self._alphabet(char)), F.lit(1)),
        )

    def written(self, value, symbols):
        def replace_char(char: Column, symbol: Column) -> Column:
            new_char = F.substring(self._alphabet(char), symbol + 1, 1)
            return F.coalesce(
                F.when(char == F.lower(char), new_char).otherwise(F.upper(new_char)),
                char,
            )

        local_part = F.array_join(
            F.zip_with(self._mailbox(value), symbols, replace_char), ""
        )
        return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


class CardNumber(PiiFormat):
    """Payment card numbers of 13 to 19 digits, ending in a Luhn check digit."""

    kind = "card"
    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

    def _check_digit(self, payload: Column) -> Column:
        def luhn_term(digit: Column, i: Column) -> Column:
            return (
                F.when(i % 2 == 1, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return F.pmod(
            F.aggregate(
                F.transform(F.reverse(payload), luhn_term),
                F.lit(0),
                lambda acc, x: acc - x,
            ),
            F.lit(10),
        )

    def is_valid(self, value):
        return self._check_digit(self.symbols(value)) == F.substring(value, -1, 1).cast(
            "int"
        )

    def symbols(self, value):
        return _extract_digits(F.left(value, F.length(value) - 1))

    def written(self, value, symbols):
        return replace_each(
            value, r"\d", F.array_append(symbols, self._check_digit(symbols))
        )


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


class Iban(PiiFormat):
    """IBANs with a valid mod-97 checksum. The country code and any other letters are preserved."""

    kind = "iban"
    pattern = r"(?=[A-Z]{2}\d\d)(?:%s)" % "|".join(
        rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )

    def _account(self, value: Column) -> Column:
        return F.substr(value, F.lit(5))

    def _with_check_digits(self, value: Column, account: Column) -> Column:
        country = F.substring(value, 1, 2)
        chars = find_all(F.concat(account, country, F.lit("00")), r"\w")
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    def is_valid(self, value):
        return self._with_check_digits(value, self._account(value)) == value

    def symbols(self, value):
        return _extract_digits(self._account(value))

    def written(self, value, symbols):
        account = replace_each(self._account(value), r"\d", symbols)
        return let(
            account, lambda new_account: self._with_check_digits(value, new_account)
        )


class SocialSecurityNumber(PiiFormat):
    """US Social Security numbers: area 001 to 899 (excluding 666), group 01 to 99 and serial 0001 to 9999."""

    kind = "ssn"
    pattern = r"\d{3}-\d{2}-\d{4}"

    def is_valid(self, value):
        return ~value.rlike(r"^(?:000|666|9)|-00-|-0000$")

    def symbols(self, value):
        return let(
            _extract_numbers(value),
            lambda n: F.array(n[0] - 1 - (n[0] > 666).cast("int"), n[1] - 1, n[2] - 1),
        )

    def radices(self, value):
        return F.lit([898, 99, 9999])

    def written(self, value, symbols):
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class PhoneNumber(PiiFormat):
    """North American phone numbers, and international numbers with a `+` prefix and 8 to 15 digits.

    The first one or two digits of the country code are preserved.
    """

    kind = "phone"
    pattern = (
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+[2-9](?:[ .()-]{0,2}\d){7,14}"
    )
    _COUNTRY = r"^\+(?:[17]|\d\d?)"

    def symbols(self, value):
        return _extract_digits(F.regexp_replace(value, self._COUNTRY, ""))

    def written(self, value, symbols):
        national_number = replace_each(
            F.regexp_replace(value, self._COUNTRY, ""), r"\d", symbols
        )
        return F.concat(F.regexp_extract(value, self._COUNTRY, 0), national_number)


class IpAddress(PiiFormat):
    """IPv4 addresses: four octets up to 255, without leading zeros. Each octet's digit count is preserved."""

    kind = "ipv4"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def _lowest(self, octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def is_valid(self, value):
        return (F.array_max(_extract_numbers(value)) <= 255) & ~value.rlike(r"\b0\d")

    def symbols(self, value):
        return F.transform(
            _extract_numbers(value), lambda octet: octet - self._lowest(octet)
        )

    def radices(self, value):
        return F.transform(
            _extract_numbers(value),
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def written(self, value, symbols):
        octets = F.zip_with(
            _extract_numbers(value),
            symbols,
            lambda octet, symbol: self._lowest(octet) + symbol,
        )
        return F.array_join(octets.cast("array<string>"), ".")


_FIRST_YEAR, _N_YEARS = 1900, 200


class Date(PiiFormat):
    """Dates from 1900 to 2099, formatted with a given Spark datetime pattern."""

    kind = "date"
    # The date range contains exactly 17 x 4297 days.
    _RADICES = (17, 4297)

    def __init__(self, pattern: str, date_format: str):
        self.pattern, self.layout = pattern, date_format

    def is_valid(self, value):
        return F.year(F.try_to_date(value, self.layout)).between(
            _FIRST_YEAR, _FIRST_YEAR + _N_YEARS - 1
        )

    def symbols(self, value):
        day_offset = F.datediff(
            F.try_to_date(value, self.layout), F.lit(date(_FIRST_YEAR, 1, 1))
        )
        return F.array(
            (day_offset / self._RADICES[1]).cast("int"), day_offset % self._RADICES[1]
        )

    def radices(self, value):
        return F.lit(list(self._RADICES))

    def written(self, value, symbols):
        new_date = F.date_add(
            F.lit(date(_FIRST_YEAR, 1, 1)), symbols[0] * self._RADICES[1] + symbols[1]
        )
        return F.date_format(new_date, self.layout)


class DayFirstDate(Date):
    """Unambiguous day-first dates such as 25/12/1990. Their pseudonyms cannot be parsed as month-first either."""

    _DAYS = [
        f"{day:%d/%m/}"
        for day in (date(2001, 1, 1) + timedelta(n) for n in range(365))
        if day.day > 12
    ]

    def __init__(self):
        super().__init__(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy")

    def _by_day(self, value: Column, on_leap_day: Column, otherwise: Column) -> Column:
        return F.when(value.startswith("29/02"), on_leap_day).otherwise(otherwise)

    def is_valid(self, value):
        return super().is_valid(value) & (_extract_numbers(value)[0] > 12)

    def symbols(self, value):
        year_offset = _extract_numbers(value)[2] - _FIRST_YEAR
        day_idx = (
            F.array_position(
                literal_array(self._DAYS, "string"), F.substring(value, 1, 6)
            )
            - 1
        )
        return self._by_day(
            value, F.array(year_offset / 4 - 1), F.array(year_offset, day_idx)
        ).cast("array<int>")

    def radices(self, value):
        return self._by_day(
            value, F.lit([_N_YEARS // 4 - 1]), F.lit([_N_YEARS, len(self._DAYS)])
        )

    def written(self, value, symbols):
        leap_day = F.format_string("29/02/%d", _FIRST_YEAR + 4 * (symbols[0] + 1))
        day_month = F.get(literal_array(self._DAYS, "string"), symbols[1])
        return self._by_day(
            value,
            leap_day,
            F.format_string("%s%d", day_month, _FIRST_YEAR + symbols[0]),
        )


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Order matters: each value uses the first format whose pattern matches and whose validation passes.
PII_FORMATS = (
    Email(),
    Iban(),
    CardNumber(),
    SocialSecurityNumber(),
    PhoneNumber(),
    IpAddress(),
    Date(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    Date(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    Date(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    Date(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    DayFirstDate(),
    Date(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    Date(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    Date(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    Date(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
)
