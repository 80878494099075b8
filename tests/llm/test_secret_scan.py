import hashlib
import random
import re
import zlib

from caremart.llm import secret_scan
from tests.llm.tables import ODD_TEXTS, by_id, documents

# Plain searches over the whole text, as the operator's definition states them.
BASE = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def base_spans(text):
    found = [
        (match.start(), number, f"{kind}:{match.start()}:{match.end()}")
        for number, (kind, (pattern, group, least)) in enumerate(BASE.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= least
    ]
    return [span for *_, span in sorted(found)]


def platform_token(body):
    """A made-up token whose checksum holds."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, place = divmod(value, 62)
        digits = secret_scan.BASE62[place] + digits
    return f"ghp_{body}{digits}"


def test_report_equals_plain_searches(spark):
    draw = random.Random(5)
    # Made-up fragments of credentials, joined at random.
    parts = ["password", "PassWd", "token", "toKen", "secret", "ſecret", "api_key", "apikey", "AKIA", "akia", "=", ":", " ", '"', "'",
             "abc123", "0123456789abcdef" * 2, "ABCDEFGH12345678", "é", "\n", "-", "deadbeef", "F00D"]
    texts = ["".join(draw.choices(parts, k=12)) for _ in range(1500)] + ODD_TEXTS
    rows = by_id(secret_scan.secret_report(documents(spark, texts)))
    assert len(rows) == len(texts)
    hits = 0
    for number, text in enumerate(texts):
        expected = base_spans(text or "")
        hits += len(expected)
        row = rows[number]
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in expected) for kind in BASE]
        assert [span for span in row.spans.split(",") if span.partition(":")[0] in BASE] == expected
    assert hits > 500


def test_checksums_decide(spark):
    good = platform_token("a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5")
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    assert [span.kind for span in secret_scan.find_spans(f"x {good} y {bad}")] == ["platform"]
    raw = bytes(range(4, 82))
    raw = bytes.fromhex("0488ade4") + raw[4:]  # made-up key material
    check = hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    value, key = int.from_bytes(raw + check), ""
    while value:
        value, place = divmod(value, 58)
        key = secret_scan.BASE58[place] + key
    assert [span.kind for span in secret_scan.find_spans(key)] == ["wallet"]
    assert secret_scan.find_spans(key[:-1] + ("2" if key[-1] != "2" else "3")) == []


def test_masking_removes_values_only(spark):
    df = documents(spark, ['password = "hunter2hunter2" and more', None, "clean"])
    rows = by_id(secret_scan.mask_secrets(df))
    assert rows[0].text == 'password = "<SECRET>" and more'
    assert rows[1].text is None
    assert rows[2].text == "clean"
    assert secret_scan.find_spans(rows[0].text) == []


def test_empty_table(spark):
    assert secret_scan.secret_report(documents(spark, [])).count() == 0
