"""Plain-Python restatements of rules, used as brute-force checks."""

import base64
import json
import math
import re

B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")


def java_double(x):
    """The JVM's double-to-text form (shortest round-trip digits)."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        r = repr(x)
        if "e" in r or "E" in r:
            r = format(x, "f")
        return r if "." in r else r + ".0"
    mant, exp = f"{x:.17e}".split("e")
    digits = repr(float(f"{x:e}"))  # placeholder, replaced below
    s = repr(x)
    m, e = (s.split("e") if "e" in s else (s, "0"))
    if "." not in m:
        m += ".0"
    sign = "-" if m.startswith("-") else ""
    m = m.lstrip("-")
    ip, fp = m.split(".")
    e = int(e)
    while len(ip) > 1:
        fp = ip[-1] + fp
        ip = ip[:-1]
        e += 1
    while ip == "0":
        ip, fp = fp[0], fp[1:]
        e -= 1
    fp = fp.rstrip("0") or "0"
    return f"{sign}{ip}.{fp}E{e}"


def parse_nan_json(text):
    return json.loads(text, parse_constant=lambda c: float("nan") if c == "NaN" else (_ for _ in ()).throw(ValueError(c)))


def command_element_ok(obj, require_audio):
    if not isinstance(obj, dict):
        return False
    if any(k not in ("id", "audio", "audioCodec", "language") for k in obj):
        return False
    if any(v is not None and not isinstance(v, str) for v in obj.values()):
        return False
    a = obj.get("audio")
    if a is not None and not (B64.fullmatch(a) and len(a) % 4 == 0):
        return False
    if require_audio and a is None:
        return False
    return True


def command_row(obj):
    a = obj.get("audio")
    return (obj.get("id"), None if a is None else base64.b64decode(a), obj.get("audioCodec"), obj.get("language"))
