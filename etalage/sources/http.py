"""Send an HTTP request and convert the response into page text or an error."""

import codecs
import re
import time
import urllib.request
from contextlib import suppress
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

from etalage import __version__
from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Prevents a response from exhausting task memory. Larger responses are stored as failures, never as truncated pages.
MAX_BODY_BYTES = 64 << 20

TIMEOUT = "timeout"
NO_CONNECTION = "no connection"
TOO_LARGE = "too large"

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_META_CHARSET = re.compile(rb"""<meta[^>]+charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_WINDOWS_1252 = "windows-1252"


class HttpResponse(NamedTuple):
    """What came back, live or from a recording. ``status`` is None if no connection was made."""

    status: int | None = None
    delay_ms: float | None = None
    charset: str | None = None
    body: bytes | None = None

    def error(self, time_limit: float) -> str | None:
        """Why this is no page: 'timeout', 'no connection', 'http 404' and the like, or 'too large'."""
        if (self.delay_ms or 0) > 1000 * time_limit:
            return TIMEOUT
        if self.status is None:
            return NO_CONNECTION
        if not 200 <= self.status < 300:
            return f"http {self.status}"
        return TOO_LARGE if len(self.body or b"") > MAX_BODY_BYTES else None

    def text(self) -> str:
        """Decode the body as a browser would: try the BOM, header charset, meta tag, UTF-8, then Windows-1252."""
        body = self.body or b""
        for bom, encoding in _BYTE_ORDER_MARKS.items():
            if body.startswith(bom):
                return body.removeprefix(bom).decode(encoding, "replace")
        for charset in (
            self.charset or "",
            *map(bytes.decode, _META_CHARSET.findall(body[:1024])),
        ):
            with suppress(LookupError, ValueError):
                is_latin1_or_ascii = codecs.lookup(charset).name in (
                    "iso8859-1",
                    "ascii",
                )
                return body.decode(
                    _WINDOWS_1252 if is_latin1_or_ascii else charset, "replace"
                )
        try:
            return body.decode()
        except UnicodeDecodeError:
            return body.decode(_WINDOWS_1252, "replace")


def request(url: str, time_limit: float) -> HttpResponse:
    """Ask for the page at an HTTP address, following redirects. Any other kind of address gets no connection."""
    start_time = time.monotonic()
    status = None
    charset = None
    body = bytearray()
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return HttpResponse()
        headers = {"User-Agent": f"etalage/{__version__}"}
        http_request = urllib.request.Request(
            quote(url, safe="%/:?#[]@!$&'()*+,;="), headers=headers
        )
        with urllib.request.urlopen(http_request, timeout=time_limit) as response:
            # The socket timeout only applies per read, so a slow server could otherwise stream indefinitely.
            while chunk := response.read1(1 << 16):
                body += chunk
                if (
                    len(body) > MAX_BODY_BYTES
                    or time.monotonic() - start_time > time_limit
                ):
                    break
            status, charset = response.status, response.headers.get_content_charset()
    except HTTPError as exc:
        status = exc.code
    except (OSError, HTTPException, ValueError):
        status = None
    return HttpResponse(
        status, 1000 * (time.monotonic() - start_time), charset, bytes(body)
    )
