import pytest

from ridewatch.__main__ import _parser


def test_commands_parse():
    p = _parser()
    a = p.parse_args(["alerts", "--jdbc-url", "jdbc:postgresql://db/postgres", "--output", "/shared/alerts"])
    assert a.command == "alerts" and a.topic == "taxi-event" and a.bootstrap_servers == "localhost:9092"
    assert p.parse_args(["publish", "--trips", "/data", "--key-by-ride"]).key_by_ride
    assert p.parse_args(["ride-count"]).command == "ride-count"
    with pytest.raises(SystemExit):
        p.parse_args(["alerts", "--output", "/x"])
