"""Plain Python versions of the text operators, for small inputs. Rows are ``(id, text)``."""

import re
from collections import Counter, defaultdict


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def covered(starts, length, size):
    marks = [False] * size
    for i in starts:
        marks[i:i + length] = [True] * length
    return marks


def without_repeats(rows, length=20):
    """``(id, words, removed, text that is left)``."""
    texts, first = [(i, words(t)) for i, t in rows], {}
    for i, w in sorted(texts, key=lambda x: x[0]):
        for at in range(len(w) - length + 1):
            first.setdefault(tuple(w[at:at + length]), (i, at))
    out = []
    for i, w in texts:
        gone = covered([at for at in range(len(w) - length + 1) if first[tuple(w[at:at + length])] < (i, at)], length, len(w))
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return out


def quality_measures(rows):
    out = []
    for i, text in rows:
        w, seen, repeated = words(text), set(), 0
        counts = Counter(tuple(w[at:at + 5]) for at in range(len(w) - 4))
        again = sum(covered([at for at in range(len(w) - 4) if counts[tuple(w[at:at + 5])] > 1], 5, len(w)))
        for line in (text or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        out.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, again,
                    len(w) < 10 or 100 * again > 20 * len(w)))
    return out


def _digits(match):
    return re.sub("[^0-9]", "", match[0])


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
]
SECRETS = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def spans(text, kinds):
    found = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, valid) in enumerate(kinds)
                   for m in re.finditer(pattern, text or "") if valid(m))
    return [(start, kind, end) for start, _, kind, end in found]


def benchmark_hits(rows, items):
    """``(id, words, words hit, sorted items)``."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        size = min(10, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[at:at + size])].add(str(item))
    out = []
    for i, text in rows:
        w, met, hit = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    met |= windows[tuple(w[at:at + size])]
                    hit |= set(range(at, at + size))
        out.append((i, len(w), len(hit), sorted(met)))
    return out
