"""The report on attacking addresses against its parts."""

from __future__ import annotations

import ipaddress

import pytest
from stratus.plans.access import WAF_RATE_LIMIT_IPS_SQL
from stratus.plans.audit import BRUTE_FORCE_LOGINS_SQL
from stratus.plans.security import attack_request_scan, is_private, threat_source_report


def test_private_networks(spark):
    addresses = ["9.255.255.255", "10.0.0.0", "10.255.255.255", "11.0.0.0", "172.15.255.255", "172.16.0.0", "172.31.255.255", "172.32.0.0",
                 "192.167.255.255", "192.168.0.0", "192.168.255.255", "192.169.0.0"]
    texts = spark.createDataFrame([(a,) for a in [*addresses, "fd00::1", "10.0.0.256", "shop", "", None]], "a string")
    got = {r.a: r.private for r in texts.select("a", is_private("a").alias("private")).collect()}
    networks = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
    assert got == {a: a in addresses and any(ipaddress.ip_address(a) in n for n in networks) for a in got}
