"""Builds small text PDFs for the tests (made up for the tests, not real reports)."""

import zlib


def _escape(line: str) -> bytes:
    out = bytearray()
    for ch in line.encode("latin-1"):
        if ch in (0x28, 0x29, 0x5C):
            out += b"\\" + bytes([ch])
        elif ch > 126:
            out += b"\\%03o" % ch
        else:
            out.append(ch)
    return bytes(out)


def build_pdf(pages: list[list[str]], compress: bool = False, use_tj_array: bool = False,
              nested: bool = False) -> bytes:
    objs: list[bytes] = []
    page_ids, content_ids = [], []
    next_id = 4
    for lines in pages:
        ops = [b"BT /F1 9 Tf 11 TL 40 760 Td"]
        for line in lines:
            if use_tj_array:
                half = len(line) // 2
                ops.append(b"[(" + _escape(line[:half]) + b") -120 (" + _escape(line[half:]) + b")] TJ T*")
            else:
                ops.append(b"(" + _escape(line) + b") Tj T*")
        ops.append(b"ET")
        stream = b"\n".join(ops)
        if compress:
            stream = zlib.compress(stream)
            head = b"<< /Length %d /Filter /FlateDecode >>" % len(stream)
        else:
            head = b"<< /Length %d >>" % len(stream)
        content_ids.append(next_id)
        objs.append((next_id, head + b"\nstream\n" + stream + b"\nendstream"))
        page_ids.append(next_id + 1)
        parent = 2
        objs.append((next_id + 1, b"<< /Type /Page /Parent %d 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>" % (parent, next_id)))
        next_id += 2
    if nested and len(page_ids) > 1:
        inner = next_id
        kids_inner = b" ".join(b"%d 0 R" % p for p in page_ids[1:])
        objs.append((inner, b"<< /Type /Pages /Kids [" + kids_inner + b"] /Count %d >>" % (len(page_ids) - 1)))
        kids = b"%d 0 R %d 0 R" % (page_ids[0], inner)
    else:
        kids = b" ".join(b"%d 0 R" % p for p in page_ids)
    objs = [(1, b"<< /Type /Catalog /Pages 2 0 R >>"),
            (2, b"<< /Type /Pages /Kids [" + kids + b"] /Count %d >>" % len(page_ids)),
            (3, b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")] + objs
    out = bytearray(b"%PDF-1.4\n")
    offsets = {}
    for num, body in objs:
        offsets[num] = len(out)
        out += b"%d 0 obj\n" % num + body + b"\nendobj\n"
    xref = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f \n" % (len(objs) + 1)
    for num in sorted(offsets):
        out += b"%010d 00000 n \n" % offsets[num]
    out += b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objs) + 1, xref)
    return bytes(out)


def build_packed_pdf(pages: list[list[str]], ascii85: bool = False) -> bytes:
    """A PDF 1.5 layout: dictionaries packed in an object stream, an xref stream instead of
    a trailer, content streams plain or ASCII-85 encoded (made up for the tests)."""
    import base64
    n_pages = len(pages)
    content_ids = [10 + i for i in range(n_pages)]
    page_ids = [20 + i for i in range(n_pages)]
    packed = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
              2: b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % p for p in page_ids) + b"] /Count %d >>" % n_pages,
              3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica >>"}
    for pid, cid in zip(page_ids, content_ids):
        packed[pid] = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>" % cid
    bodies, offsets, pos = [], [], 0
    for num, body in packed.items():
        offsets.append(b"%d %d" % (num, pos))
        bodies.append(body)
        pos += len(body) + 1
    header = b" ".join(offsets) + b"\n"
    objstm = header + b"\n".join(bodies)
    out = bytearray(b"%PDF-1.5\n")
    out += b"5 0 obj\n<< /Type /ObjStm /N %d /First %d /Length %d >>\nstream\n" % (len(packed), len(header), len(objstm))
    out += objstm + b"\nendstream\nendobj\n"
    for cid, lines in zip(content_ids, pages):
        ops = b"\n".join([b"BT /F1 9 Tf"] + [b"(" + _escape(l) + b") Tj T*" for l in lines] + [b"ET"])
        if ascii85:
            data = b"<~" + base64.a85encode(ops) + b"~>"
            out += b"%d 0 obj\n<< /Length %d /Filter /ASCII85Decode >>\nstream\n" % (cid, len(data)) + data
        else:
            out += b"%d 0 obj\n<< /Length %d >>\nstream\n" % (cid, len(ops)) + ops
        out += b"\nendstream\nendobj\n"
    xref = b"\x00" * 8
    out += b"6 0 obj\n<< /Type /XRef /Root 1 0 R /Size 30 /W [1 2 1] /Length %d >>\nstream\n" % len(xref)
    out += xref + b"\nendstream\nendobj\nstartxref\n0\n%%EOF\n"
    return bytes(out)
