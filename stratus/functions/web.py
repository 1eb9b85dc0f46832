"""Column expressions for load balancer records: URL parts, services, addresses,
user agents and e-mail masking.  All are JVM-side built-ins, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://host:port/path?query with a numeric port and a path starting at '/'.
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#:@\s]+):([0-9]{1,5})(/[^?]*)(\?(.*))?$"

# An e-mail address: local part, '@' or its percent-escape '%40', then dot-joined
# labels whose last label holds at least two letters.
EMAIL_PATTERN = (
    r"[A-Za-z0-9._+\-]+(?:@|%40)(?:[A-Za-z0-9\-]+\.)+"
    r"[A-Za-z0-9\-]*[A-Za-z][A-Za-z0-9\-]*[A-Za-z][A-Za-z0-9\-]*"
)
EMAIL_MASK = "<email>"

IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"

HEALTH_CHECK_PATH = "/healthcheck"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_of(target_group="target_group") -> Column:
    """Service name of a target group: the name without its leading 'tg-'."""
    tg = _col(target_group)
    return F.when(tg.startswith("tg-"), F.substring(tg, 4, 1 << 30)).otherwise(tg)


def url_valid(url="url") -> Column:
    return F.coalesce(_col(url).rlike(URL_PATTERN), F.lit(False))


def _url_group(url, idx: int) -> Column:
    u = _col(url)
    return F.when(u.rlike(URL_PATTERN), F.regexp_extract(u, URL_PATTERN, idx))


def url_scheme(url="url") -> Column:
    return F.lower(_url_group(url, 1))


def url_host(url="url") -> Column:
    return F.lower(_url_group(url, 2))


def url_port(url="url") -> Column:
    return _url_group(url, 3).cast("int")


def url_path(url="url") -> Column:
    """Text after host and port up to the first '?', case kept."""
    return _url_group(url, 4)


def url_query(url="url") -> Column:
    """Text after the first '?', null when the URL has none."""
    u = _col(url)
    return F.when(u.rlike(URL_PATTERN) & (F.regexp_extract(u, URL_PATTERN, 5) != ""),
                  F.regexp_extract(u, URL_PATTERN, 6))


def is_health_check(url="url") -> Column:
    return F.coalesce(url_path(url) == HEALTH_CHECK_PATH, F.lit(False))


ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"


def _decoded_once(text: Column) -> Column:
    """Percent-escapes replaced by their characters; those of bytes that are no text become a replacement mark."""
    text = F.regexp_replace(text, "%(25)+(?=[0-9A-Fa-f]{2})", "%")  # %2525.. is one escape written many times over
    text = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")  # a lone percent sign stays
    return F.try_url_decode(F.regexp_replace(text, r"\+", "%2B"))  # and so does a plus


def fully_decoded(text: Column) -> Column:
    """Text whose percent-escapes are decoded again and again until none is left.

    A round that leaves escapes takes away at least one percent sign, so there
    are as many rounds as signs after the first one, which is none for most texts.
    """
    once = F.when(text.rlike(ESCAPE_PATTERN), _decoded_once(text)).otherwise(text)
    signs = F.length(F.regexp_replace(once, "[^%]", ""))
    rounds = F.when(once.rlike(ESCAPE_PATTERN), F.array_repeat(F.lit(0), signs)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(rounds, once, lambda t, _: F.when(t.rlike(ESCAPE_PATTERN), _decoded_once(t)).otherwise(t))


def is_malformed() -> Column:
    """A record whose request could not be parsed by the load balancer."""
    return (F.col("url") == "-") | (F.col("method") == "-")


REQUEST_COLUMNS = ["trace_id", "ts", "day", "client_ip", "service", "host", "path", "query", "method", "status",
                   "target_status", "latency_s", "sent_bytes"]


def request_columns() -> list[Column | str]:
    """The columns of a curated request, from those of a log record."""
    latency = F.when(F.col("target_time") >= 0, F.col("request_time") + F.col("target_time") + F.col("response_time"))
    return ["trace_id", "ts", F.to_date("ts").alias("day"), "client_ip", service_of("target_group").alias("service"),
            url_host("url").alias("host"), url_path("url").alias("path"), url_query("url").alias("query"),
            "method", "status", "target_status", latency.alias("latency_s"), "sent_bytes"]


def mask_emails(url="url") -> Column:
    """Replace every e-mail address with a fixed token, keeping all other text."""
    return F.regexp_replace(_col(url), EMAIL_PATTERN, EMAIL_MASK)


def count_emails(url="url") -> Column:
    return F.size(F.regexp_extract_all(_col(url), F.lit(EMAIL_PATTERN), 0)).cast("int")


def ipv4_number(ip="client_ip") -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; null for IPv6 or malformed text."""
    c = _col(ip)
    octets = [F.regexp_extract(c, IPV4_PATTERN, i).cast("bigint") for i in range(1, 5)]
    ok = c.rlike(IPV4_PATTERN)
    for o in octets:
        ok = ok & (o <= 255)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(ok, number)


def is_address(value="source_ip") -> Column:
    """True for an IPv4 text made only of digits and dots, or any text with ':' (IPv6)."""
    c = _col(value)
    return F.coalesce(c.rlike(r"^[0-9.]+$") | c.contains(":"), F.lit(False))


def normalize_ws(value) -> Column:
    """Lower-case, strip leading and trailing white space, collapse inner runs."""
    c = F.lower(_col(value))
    c = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(c, r"\s+", " ")


# Client families of user agents: ordered (family, substrings) rules; the first
# rule with a case-insensitive substring match wins.
UA_FAMILY_RULES = [
    ("health", ["healthchecker"]),
    ("loadgen", ["loadgen"]),
    ("app", ["shopapp"]),
    ("bot", ["bot", "crawler", "curl", "python-requests", "go-http-client", "masscan", "zgrab"]),
    ("firefox", ["firefox"]),
    ("chrome", ["chrome"]),
    ("safari", ["safari"]),
]


def ua_family(user_agent="user_agent") -> Column:
    ua = F.lower(_col(user_agent))
    expr = None
    for family, needles in UA_FAMILY_RULES:
        cond = None
        for n in needles:
            hit = ua.contains(n)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    trimmed = F.regexp_replace(_col(user_agent), r"^\s+|\s+$", "")
    expr = expr.when(trimmed.isin("", "-"), F.lit("empty"))
    return expr.otherwise(F.lit("other"))


def lb_cluster(lb_name="lb_name") -> Column:
    """Second '/'-separated segment of a load balancer name (its cluster)."""
    return F.get(F.split(_col(lb_name), "/"), F.lit(1))
