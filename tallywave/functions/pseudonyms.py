"""Pseudonyms for subscriber numbers."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_LENGTH = 4

# The block size of SHA-256 and the two padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hashed_number(number: Column) -> Column:
    """The lake's pseudonym: lower-case hex MD5 of the number's text, leading zeros included.

    It is unsalted, so anyone can reverse it by trying all phone numbers. See :func:`keyed_pseudonym`.
    """
    return F.md5(number.cast("string"))


def is_hashed(number: Column) -> Column:
    """Whether the text has the form of :func:`hashed_number`."""
    return number.rlike(r"\A[0-9a-f]{32}\z")


def masked_number(number: Column | str, keep: int = MASK_LENGTH) -> Column:
    """The last characters of a hashed number. Many subscribers share one mask: never join on it."""
    return F.right(number, F.lit(keep))


def number_bucket(number: Column | str, buckets: int) -> Column:
    """A stable bucket from 0 to ``buckets - 1``, to partition tables that are keyed by subscriber."""
    return F.pmod(F.xxhash64(number), buckets).cast("int")


def keyed_pseudonym(number: Column, secret: bytes) -> Column:
    """Lower-case hex HMAC-SHA-256 of the text, from built-in functions only.

    The padded key is part of the query plan, so guard plans and event logs like the secret itself.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    key = key.ljust(_BLOCK_BYTES, b"\0")

    def digest(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return digest(_OUTER_PAD, F.unhex(digest(_INNER_PAD, number.cast("binary"))))
