"""AES-256 cell encryption as Spark column expressions.

Cells are encrypted with AES in ECB mode with PKCS#7 padding over the UTF-8
bytes of the plaintext, so equal plaintexts give equal ciphertexts and a
ciphertext's length is 16 * (floor(bytes / 16) + 1).  Everything runs inside
Spark's own ``aes_encrypt`` / ``try_aes_decrypt``, so it stays in whole-stage
code generation; no Python touches a cell.

A cell that does not decrypt under the key (written under another key, cut
short, or not UTF-8 after decryption) reads as NULL, never as an error.

Decryption costs far more than anything else here, most of all where it fails,
so every expression below names the decrypted cell only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODE = "ECB"
PADDING = "PKCS"

# Spark hides strings matching this pattern in plan text and the UI; a 32-byte
# key written as hex is 64 hex digits.
KEY_REDACTION_PATTERN = "(?i)[0-9a-f]{64}"


def key_bytes(key: bytes | bytearray | str) -> bytes:
    """Normalise a 32-byte AES-256 key given as bytes or as 64 hex digits."""
    raw = bytes.fromhex(key) if isinstance(key, str) else bytes(key)
    if len(raw) != 32:
        raise ValueError("an AES-256 key has 32 bytes")
    return raw


def key_literal(key: bytes | bytearray | str) -> Column:
    """The key as a binary literal column."""
    return F.lit(bytearray(key_bytes(key)))


def hide_keys_in_plans(spark: SparkSession) -> None:
    """Make Spark redact hex-written keys from plan strings, unless already configured."""
    current = spark.conf.get("spark.sql.redaction.string.regex", None)
    if not current:
        spark.conf.set("spark.sql.redaction.string.regex", KEY_REDACTION_PATTERN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encrypt(value: Column | str, key: bytes | str) -> Column:
    """Encrypt a value's text form (UTF-8) under ``key``; NULL stays NULL."""
    plain = _col(value).cast("string").cast("binary")
    return F.aes_encrypt(plain, key_literal(key), F.lit(MODE), F.lit(PADDING))


def decrypt_bytes(cipher: Column | str, key: bytes | str) -> Column:
    """Plaintext bytes of a cell, NULL when NULL or when it does not decrypt."""
    return F.try_aes_decrypt(_col(cipher), key_literal(key), F.lit(MODE), F.lit(PADDING))


def decrypt_text(cipher: Column | str, key: bytes | str) -> Column:
    """Plaintext of a cell as a string; NULL when unreadable or not valid UTF-8."""
    return F.try_validate_utf8(decrypt_bytes(cipher, key).cast("string"))


def decrypt_long(cipher: Column | str, key: bytes | str) -> Column:
    """A cell holding decimal integer text, as a bigint; NULL when not an integer."""
    return F.regexp_extract(decrypt_text(cipher, key), "^-?[0-9]+$", 0).try_cast("bigint")


def decrypt_decimal(cipher: Column | str, key: bytes | str, dtype: str = "decimal(5,2)") -> Column:
    """A cell holding decimal text (such as ``88.50``) as a decimal; NULL when unreadable."""
    return F.regexp_extract(decrypt_text(cipher, key), r"^-?[0-9]+(\.[0-9]+)?$", 0).try_cast(dtype)


def readable(cipher: Column | str, key: bytes | str) -> Column:
    """True when a non-NULL cell decrypts under ``key``; NULL for a NULL cell."""
    c = _col(cipher)
    return F.when(c.isNotNull(), decrypt_text(c, key).isNotNull())


# A dictionary of distinct ciphertexts larger than this is not broadcast;
# cells are then decrypted row by row instead.
DICTIONARY_MAX_ENTRIES = 1_000_000


def decode_by_dictionary(df: DataFrame, cipher_col: str, out_col: str, decoder,
                         key: bytes | str, max_entries: int = DICTIONARY_MAX_ENTRIES) -> DataFrame:
    """Add ``out_col`` = ``decoder(cipher_col, key)``, decrypting each distinct ciphertext once.

    ECB cells are deterministic, so a column drawn from a small domain (grades
    in quarter points, ids of one course) holds few distinct ciphertexts.  The
    distinct cells are counted first; when there are at most ``max_entries``,
    they are decrypted once and broadcast-joined back, which turns an AES call
    per row into a hash lookup.  Otherwise every row is decrypted in place.
    """
    cells = df.select(F.col(cipher_col).alias("__cell")).where(F.col("__cell").isNotNull()).distinct()
    if cells.count() > max_entries:
        return df.withColumn(out_col, decoder(F.col(cipher_col), key))
    table = F.broadcast(cells.select("__cell", decoder(F.col("__cell"), key).alias(out_col)))
    return df.join(table, df[cipher_col] == table["__cell"], "left").drop("__cell")
