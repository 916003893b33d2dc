"""Content digests, message keys and the producers' partitioning hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, sha1, sha2, when

_SHA2_BITS = {"SHA-224": 224, "SHA-256": 256, "SHA-384": 384, "SHA-512": 512}


def hex_digest(value: Column, algorithm: str) -> Column:
    """Return the lowercase hex MD5, SHA-1 or SHA-2 digest of a binary or UTF-8 string column."""
    if algorithm == "MD5":
        return md5(value)
    if algorithm == "SHA-1":
        return sha1(value)
    if algorithm in _SHA2_BITS:
        return sha2(value, _SHA2_BITS[algorithm])
    raise ValueError(f"Unknown digest algorithm {algorithm!r}.")


def message_key(name: Column, ct: Column) -> Column:
    """Return a reading's message key: the MD5 of its name concatenated with its timestamp."""
    return md5(concat(name, ct.cast("string")))


def digest_hash(digest: Column) -> Column:
    """Return the absolute Java ``String.hashCode`` of ``digest``, the hex MD5 of a message key.

    This must match the producers' partitioning hash so that messages with the same key go to the
    same partition. ``digest`` is evaluated once per character, so pass a precomputed column.
    """
    # Cast to binary: Spark indexes bytes directly, but scans a string from the start.
    digits = (digest.cast("binary").substr(32 - power, 1) for power in range(32))
    char_codes = (F.ascii(digit.cast("string")).cast("bigint") for digit in digits)
    terms = (code * pow(31, power, 2**32) for power, code in enumerate(char_codes))
    return F.abs(sum(terms, lit(2**31)).bitwiseAND(2**32 - 1) - 2**31)


def digest_partition(digest: Column, payload: Column, num_partitions: int) -> Column:
    """Return the topic partition for a message.

    A null payload goes to the last partition. Otherwise, a null key digest yields null.
    """
    if num_partitions < 1:
        raise ValueError("A topic needs at least one partition.")
    hash_partition = digest_hash(digest) % num_partitions
    return (
        when(payload.isNull(), num_partitions - 1).otherwise(hash_partition).cast("int")
    )
