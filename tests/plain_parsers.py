"""Plain-Python readings of the request formats, used as brute-force oracles."""

from datetime import date

FIELDS = [
    "utc_time", "pid", "root_domain", "lex_id", "ip_address", "us_privacy", "dnt",
    "partner_uids_count", "req_filter_reasons", "country", "region", "device_type",
    "browser", "browser_version", "has_cookie", "source", "host_name", "data_center",
]


def split_line(line: str) -> tuple[list[str], bool]:
    """Fields of one line, left to right, and whether a quote stays open."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append("".join(buf))
                return fields, True
            k = line.find(",", j)
            if k < 0:
                fields.append("".join(buf) + line[j:])
                return fields, False
            fields.append("".join(buf) + line[j:k])
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields, False
            fields.append(line[i:k])
            i = k + 1


def positional(line: str) -> dict:
    fields, unclosed = split_line(line)
    row = {name: (fields[i] if i < len(fields) else None) for i, name in enumerate(FIELDS)}
    row["n_fields"] = len(fields)
    row["unclosed"] = unclosed
    return row


def hour_label(path: str | None):
    """Report hour named by a folder path, or None."""
    if path is None:
        return None
    segs = path.rstrip("/").split("/")
    if len(segs) < 2:
        return None
    d, h = (s.rsplit("=", 1)[-1] for s in segs[-2:])
    parts = d.split("-")
    if len(parts) != 3 or not (len(parts[0]) == 4 and all(p.isascii() and p.isdigit() for p in parts)):
        return None
    if not (1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2):
        return None
    if not (h.isascii() and h.isdigit() and 1 <= len(h) <= 2 and int(h) <= 23):
        return None
    try:
        day = date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None
    return f"{day.isoformat()} {int(h):02d}:00:00.0"
