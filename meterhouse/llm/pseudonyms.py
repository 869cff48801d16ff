"""Format-preserving pseudonymization of personally identifiable information (PII).

Only valid values are replaced, and their pseudonyms are also valid: card numbers pass the Luhn check
and dates remain real dates. A pseudonym depends only on the value and the secret, so equal values
map consistently across documents without a lookup table or a shuffle.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.corpus import get_document_texts
from meterhouse.llm.feistel import Permutation

# One named group per PII kind. If several match at the same position, the first takes precedence.
_PII_PATTERN = re.compile(
    r"""
      (?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']?[ ]{0,3}[=:][ ]{0,3}["']?
      (?P<secret>(?=[A-Za-z_+/-]{0,255}[0-9])[A-Za-z0-9_+/-]{6,})
    | (?<!\w)(?:
        (?P<email>\w[\w.%+-]{0,63}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}\.[A-Za-z]{2,24})
      | (?:AKIA|ASIA|gh[pousr]_|sk_live_)(?P<key>[A-Za-z0-9]{16,})
      | (?P<iban>[A-Z]{2}[0-9]{2}
          (?:[A-Z0-9]{11,30}|[ ][A-Z0-9]{4}(?:[ ][0-9]{4}){2,6}(?:[ ][0-9]{1,3})?))
      | (?<![0-9][.-])(?:
          (?P<phone>\+[0-9]{8,15}
            | (?:\+1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}
            | \+[0-9]{1,3}[ .-](?:\([0-9]{1,4}\)[ ]?)?[0-9](?:[ .-]?[0-9]){5,11})
        | (?P<card>[2-6][0-9]{12,18}
            | [2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))
        | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
        | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
        | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}
            | [0-9]{1,2}/[0-9]{1,2}/[0-9]{4} | [0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})
        )(?![.-][0-9])
      )(?:(?!\w)|(?=T[0-9]{2}:))
    """,
    re.VERBOSE,
)
# Cheap prefilter: every PII match contains one of these, while most texts do not.
_PII_PREFILTER = r"[0-9@_]|A[KS]IA"

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_SECRET_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_SECRET_CHUNK_SIZE = 128
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "value": pa.string()})
)
_SCHEMA = "doc_id long, text string, findings array<struct<kind:string,start:long,value:string>>"


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return the pseudonymized ``text`` and its ``findings`` (kind, start, value) per ``doc_id``.

    Supported kinds are card, iban, ssn, phone, ip, date (1900 to 2099; month first if written with
    slashes), email (local part only), secret and key. All other text, including values that fail
    validation, is left unchanged. See ``corpus`` for how malformed rows are handled.
    """
    return _permute_documents(docs, Permutation(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymize``. Lossless, except that unpadded dates may gain leading zeros."""
    return _permute_documents(docs, Permutation(secret, steps=-1))


def replace_values(text: str, permutation: Permutation) -> tuple[str, list[dict]]:
    """Permute valid PII values, returning the new text and each replacement with its new offset."""
    parts = []
    findings = []
    input_pos = 0
    output_pos = 0
    for match in _PII_PATTERN.finditer(text):
        kind = match.lastgroup
        if value := _PERMUTERS_BY_KIND[kind](match[kind], permutation):
            output_pos += match.start(kind) - input_pos
            findings.append({"kind": kind, "start": output_pos, "value": value})
            parts += [text[input_pos : match.start(kind)], value]
            input_pos = match.end(kind)
            output_pos = output_pos + len(value)
    return "".join([*parts, text[input_pos:]]), findings


def _permute_documents(docs: DataFrame, permutation: Permutation) -> DataFrame:
    def permute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            texts = batch["text"].to_pylist()
            findings = [[]] * len(batch)
            may_contain_pii = pc.match_substring_regex(batch["text"], _PII_PREFILTER)
            for row in np.flatnonzero(may_contain_pii.to_numpy(zero_copy_only=False)):
                texts[row], findings[row] = replace_values(texts[row], permutation)
            columns = [
                batch["doc_id"],
                pa.array(texts),
                pa.array(findings, _FINDINGS_TYPE),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "findings"])

    return (
        get_document_texts(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(permute_batches, _SCHEMA)
    )


def _apply_layout(symbols: Iterable[str], template: str) -> str:
    """Replace the alphanumeric characters in ``template`` with ``symbols``, keeping separators."""
    symbols = iter(symbols)
    return "".join(next(symbols) if char.isalnum() else char for char in template)


def _get_alphabet(char: str) -> str:
    """Return the characters in the same 128-code-point block and Unicode category as ``char``."""
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    category = unicodedata.category(char)
    return "".join(
        candidate for candidate in block if unicodedata.category(candidate) == category
    )


def _permute_alphanumerics(value: str, permutation: Permutation, tweak: str) -> str:
    symbols = [char for char in value if char.isalnum()]
    return _apply_layout(
        permutation.of_symbols(symbols, [*map(_get_alphabet, symbols)], tweak), value
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(value: str, permutation: Permutation) -> str | None:
    digits = re.sub("[ -]", "", value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_alphanumerics(
        digits[1:-1], permutation, f"card {digits[0]}"
    )
    return _apply_layout(payload + _luhn_check_digit(payload), value)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_alphanumerics(account, permutation, f"iban {country}")
    return _apply_layout(
        country + _iban_check_digits(country, account) + account, value
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.of_symbols(parts, _SSN_PARTS, "ssn"))


def _permute_phone(value: str, permutation: Permutation) -> str | None:
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    country_code = re.match(r"\+[0-9]{1,3}(?![0-9])|\+[0-9]|", value)[0]
    return country_code + _permute_alphanumerics(
        value.removeprefix(country_code), permutation, "phone"
    )


def _permute_ip(value: str, permutation: Permutation) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTET_RANGES[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges, strict=True)):
        return None
    return ".".join(map(str, permutation.of_symbols(octets, ranges, "ip")))


def _permute_date(value: str, permutation: Permutation) -> str | None:
    separator = re.search("[-/.]", value)[0]
    field_order = {"-": "year month day", "/": "month day year", ".": "day month year"}[
        separator
    ]
    fields = dict(zip(field_order.split(), value.split(separator), strict=True))
    try:
        parsed_date = date(**{name: int(digits) for name, digits in fields.items()})
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed_date <= _LAST_DAY:
        return None
    day_offset = permutation.of_number(
        (parsed_date - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
    )
    permuted_date = _FIRST_DAY + timedelta(day_offset)
    return separator.join(
        str(getattr(permuted_date, name)).zfill(len(fields[name])) for name in fields
    )


def _permute_email(value: str, permutation: Permutation) -> str:
    local_part, domain = value.split("@")
    return f"{_permute_alphanumerics(local_part, permutation, f'email {domain.lower()}')}@{domain}"


def _permute_secret(value: str, permutation: Permutation) -> str:
    """Permute a secret within character classes, preserving numeric and hexadecimal formats."""
    permuted_chars = []
    for start in range(0, len(value), _SECRET_CHUNK_SIZE):
        chunk = value[start : start + _SECRET_CHUNK_SIZE]
        alphabets = [
            next((a for a in _SECRET_ALPHABETS if char in a), char) for char in chunk
        ]
        permuted_chars += permutation.of_symbols(chunk, alphabets, f"secret {start}")
    return "".join(permuted_chars)


_PERMUTERS_BY_KIND = {
    "card": _permute_card,
    "date": _permute_date,
    "email": _permute_email,
    "iban": _permute_iban,
    "ip": _permute_ip,
    "key": _permute_secret,
    "phone": _permute_phone,
    "secret": _permute_secret,
    "ssn": _permute_ssn,
}
