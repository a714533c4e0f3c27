"""Term-to-bucket hashes for the hashed bag-of-terms embedding.

``md5`` runs inside the JVM: the first 15 hex digits of the term's UTF-8 MD5
digest read as an integer, modulo the dimension.  ``blake2b`` (8-byte digest,
little-endian unsigned, modulo the dimension) has no Spark built-in, so it runs
as an Arrow-batched pandas UDF over each document's terms.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = ("md5", "blake2b")


def md5_bucket(term: Column, dim: int) -> Column:
    return F.pmod(F.conv(F.substring(F.md5(term), 1, 15), 16, 10).cast("long"), F.lit(dim))


def _blake2b_buckets(terms: Column, dim: int) -> Column:
    @F.pandas_udf("array<int>")
    def buckets(lists: pd.Series) -> pd.Series:
        def one(term: str) -> int:
            return int.from_bytes(hashlib.blake2b(term.encode(), digest_size=8).digest(), "little") % dim

        return lists.map(lambda terms: [one(t) for t in terms])

    return buckets(terms)


def term_buckets(terms: Column, dim: int, hash_name: str = "md5") -> Column:
    """The bucket of every term of an array."""
    if hash_name == "md5":
        return F.transform(terms, lambda term: md5_bucket(term, dim).cast("int"))
    if hash_name == "blake2b":
        return _blake2b_buckets(terms, dim)
    raise ValueError(f"unknown hash {hash_name!r}; choose one of {HASHES}")
