"""DuckDB reference queries that define each job's expected output independently of its Spark code.

DuckDB has no CRC-32 function, so the queries use ``(text).crc32()``, which is expanded inline at load time.
"""

import zlib
from pathlib import Path

_UINT32_MASK = 0xFFFFFFFF


def _build_crc32_sql() -> str:
    """Build a chain of SQL list functions that computes the CRC-32 of ASCII text with one table lookup per byte."""
    crc_table = [
        zlib.crc32(bytes([byte]), _UINT32_MASK) ^ _UINT32_MASK for byte in range(256)
    ]
    reducer_sql = (
        f"lambda crc, byte: xor(crc >> 8, ({crc_table})[(xor(crc, byte) & 255) + 1])"
    )
    to_bytes_sql = (
        ".string_split('').list_transform(lambda letter: ascii(letter)::BIGINT)"
    )
    return (
        f"{to_bytes_sql}.list_reduce({reducer_sql}, {_UINT32_MASK}).xor({_UINT32_MASK})"
    )


def load_statements(sql_dir: Path = Path(__file__).parent) -> dict[str, str]:
    """Load every ``.sql`` file under ``sql_dir`` as an executable query, keyed by job name."""
    crc32_sql = _build_crc32_sql()
    return {
        path.stem: path.read_text("utf-8").replace(".crc32()", crc32_sql)
        for path in sorted(sql_dir.rglob("*.sql"))
    }
