"""Expected shape of a document's text, read off with patterns."""

import re

_BREAK = "\n\r\x0b\x0c\x1c-\x1e\x85  "
#: From the first visible character of a line to its last one.
_VISIBLE = re.compile(rf"\S(?:[^{_BREAK}]*\S)?")


def shape_of(pages):
    """(pages, characters between the outermost visible ones, ten header lines, capped body, body length)."""
    text = "\n".join(filter(None, pages))
    found = [(m.start(), m.end(), m[0]) for m in _VISIBLE.finditer(text)]
    body = "\n".join(line for _, _, line in found[10:])
    return len(pages), found[-1][1] - found[0][0] if found else 0, [f[2] for f in found[:10]], body[:150000], len(body)
