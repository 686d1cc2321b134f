"""IPv4 text to its big-endian 32-bit number, as a built-in expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dot-separated parts of 1 to 3 ASCII digits, nothing else around them.
_DOTTED = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_number(ip: Column | str) -> Column:
    """``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d``; NULL when malformed.

    Leading zeros are allowed (``010`` is 10); an octet above 255, a sign,
    a space or any part count other than four gives NULL.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.split(ip, r"\.", -1)
    octets = [F.get(parts, F.lit(i)).cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(F.coalesce(ip.rlike(_DOTTED), F.lit(False)) & in_range, number)
