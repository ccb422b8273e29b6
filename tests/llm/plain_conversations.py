"""Repair of one conversation by trying every edit."""

import functools
import hashlib


def plain_repair(rows):
    """The repair of one conversation's (turn, role, text) rows in order, by trying every edit."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "-")
        seen.add((role, text))

    @functools.cache
    def best(i, end, inserted=0):  # (cost, audit, repaired lines)
        ways = [(0, "", ())] if i == len(rows) and end in ("", "a") else []
        new = "assistant" if end == "u" else "user"

        def add(cost, letter, lines, rest):
            ways.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        if inserted < 3:
            add(3, "I", (new + ":",), best(i, new[0], inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", (), best(i + 1, end))
            if faults[i] not in "bd":
                more = 3 if faults[i] == "t" else 0
                if (end, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                    add(more, "K", (f"{role}:{text}",), best(i + 1, role[0]))
                add(more + 3, "R", (f"{new}:{text}",), best(i + 1, new[0]))
        return min(ways, default=(1e9, "", ()))

    cost, audit, lines = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in "bdt"],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
