"""Column expressions for raw web access-log lines.

A line parses when it is, in full::

    IP ident user status bytes ms [dd/Mon/yyyy:HH:mm:ss +hhmm] "request" "referrer" "agent"

with single spaces between the first six fields, one space before the bracket, one or
more spaces between the quoted fields, ``bytes`` a number or ``-`` and the request made
of exactly three space-separated parts.  The whole match is evaluated by one anchored
pattern; the groups are then cut apart with a single ``regexp_replace`` + ``split`` so
each row runs the regex engine twice instead of once per field (``matched_access_groups``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored layout of an access-log line.  Groups, in order: remote_ip, ident, auth_user,
# status, bytes, handle_time, day, month name, year, hour, minute, second, zone sign,
# zone hours, zone minutes, method, target, protocol, referrer, agent.
ACCESS_LINE_PATTERN = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) (\d+) (\d+|-) (\d+) '
    r'\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"([^" ]*) ([^" ]*) ([^" ]*)" +"([^"]*)" +"([^"]*)"\z'
)
ACCESS_GROUPS = 20

# English month abbreviations, January to December, as written in access-log times.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Browser families: (substrings, family), tested in order, case-sensitive; first match wins.
BROWSER_RULES = [
    (["Edg/"], "Edge"),
    (["OPR/", "Opera"], "Opera"),
    (["SamsungBrowser/"], "Samsung Internet"),
    (["Chrome/"], "Chrome"),
    (["Firefox/"], "Firefox"),
    (["Safari/"], "Safari"),
    (["Trident/"], "Internet Explorer"),
]

# Operating-system families: (substrings, family), tested in order, case-sensitive.
OS_RULES = [
    (["Windows NT"], "Windows"),
    (["Android"], "Android"),
    (["iPhone", "iPad"], "iOS"),
    (["Mac OS X"], "macOS"),
    (["Linux"], "Linux"),
]

UNKNOWN = "Unknown"

_GROUP_SEP = ' "'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matched_access_groups(text: Column | str) -> Column:
    """``array<string>`` of the 20 groups of a value known to match ``ACCESS_LINE_PATTERN`` (one regex run).

    The groups are joined with a space and a double quote, which no group can contain in a row: the first six fields hold
    no space, the time parts are digits and letters, and the request parts and quoted fields hold no double quote.
    """
    replacement = _GROUP_SEP.join(f"${i}" for i in range(1, ACCESS_GROUPS + 1))
    return F.split(F.regexp_replace(_col(text), ACCESS_LINE_PATTERN, replacement), _GROUP_SEP, -1)


def rule_family(agent: Column | str, rules: list[tuple[list[str], str]]) -> Column:
    """First family whose substrings occur in the agent; ``Unknown`` otherwise."""
    agent = _col(agent)
    expr = None
    for needles, family in rules:
        cond = None
        for needle in needles:
            c = F.instr(agent, needle) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return F.coalesce(expr.otherwise(F.lit(UNKNOWN)), F.lit(UNKNOWN))


def browser_family(agent: Column | str) -> Column:
    return rule_family(agent, BROWSER_RULES)


def os_family(agent: Column | str) -> Column:
    return rule_family(agent, OS_RULES)


def local_time_to_epoch_ms(day, month_name, year, hour, minute, second, sign, zone_h, zone_m) -> Column:
    """Epoch milliseconds of a local time written with its own ``±hhmm`` zone; null if impossible."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name).cast("int")
    y, d = year.try_cast("int"), day.try_cast("int")
    h, mi, s = hour.try_cast("int"), minute.try_cast("int"), second.try_cast("int")
    zh, zm = zone_h.try_cast("int"), zone_m.try_cast("int")
    possible = (month > 0) & (d >= 1) & (d <= days_in_month(y, month)) & (h < 24) & (mi < 60) & (s < 60) & (zm < 60)
    local_s = days_from_civil(y, month, d) * F.lit(86400) + h * F.lit(3600) + mi * F.lit(60) + s
    offset_s = (zh * F.lit(60) + zm) * F.lit(60)
    signed = F.when(sign == F.lit("-"), -offset_s).otherwise(offset_s)
    return F.when(possible, (local_s - signed) * F.lit(1000))


def days_in_month(year: Column, month: Column) -> Column:
    leap = ((F.pmod(year, F.lit(4)) == 0) & (F.pmod(year, F.lit(100)) != 0)) | (F.pmod(year, F.lit(400)) == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def days_from_civil(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, in integer arithmetic.

    Plain arithmetic keeps the expression inside whole-stage code generation.
    """
    y = (year - F.when(month <= 2, F.lit(1)).otherwise(F.lit(0))).cast("long")
    era = F.floor(y / F.lit(400))
    yoe = y - era * F.lit(400)
    mp = F.when(month > 2, month - F.lit(3)).otherwise(month + F.lit(9)).cast("long")
    doy = F.floor((mp * F.lit(153) + F.lit(2)) / F.lit(5)) + day - F.lit(1)
    doe = yoe * F.lit(365) + F.floor(yoe / F.lit(4)) - F.floor(yoe / F.lit(100)) + doy
    return (era * F.lit(146097) + doe - F.lit(719468)).cast("long")
