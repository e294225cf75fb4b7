"""Station feeds described as data: one conform step serves all of them.

A feed is an id prefix, the raw column that keys a station, and where each
warehouse column comes from. Feeds that carry a commune code fill
``city_code`` directly; feeds that only name their city get it from the
commune-name lookup (``city_by_name``).
"""

from __future__ import annotations

from dataclasses import dataclass

from velostat.sources.tables import NANTES_ROWS, PARIS_ROWS


@dataclass(frozen=True)
class StationFeed:
    """Where one station feed keeps each field the warehouse needs."""

    name: str
    table: str
    prefix: str
    code: str
    station_name: str
    city_name: str
    city_code: str | None
    address: str | None
    position: str
    status: str
    capacity: str
    docks: str
    bikes: str
    reading: str
    # Raw columns in table order, without the key and fetched_at: the
    # tie-breaking order between repeats of one station in one poll.
    table_order: tuple[str, ...]

    @property
    def city_by_name(self) -> bool:
        return self.city_code is None


PARIS = StationFeed(
    name="paris",
    table=PARIS_ROWS,
    prefix="PARIS-",
    code="stationcode",
    station_name="name",
    city_name="nom_arrondissement_communes",
    city_code="code_insee_commune",
    address=None,
    position="coordonnees_geo",
    status="is_installed",
    capacity="capacity",
    docks="numdocksavailable",
    bikes="numbikesavailable",
    reading="duedate",
    table_order=("name", "nom_arrondissement_communes", "code_insee_commune",
                 "coordonnees_geo", "is_installed", "capacity",
                 "numdocksavailable", "numbikesavailable", "duedate"),
)

NANTES = StationFeed(
    name="nantes",
    table=NANTES_ROWS,
    prefix="NANTES-",
    code="number",
    station_name="name",
    city_name="contract_name",
    city_code=None,
    address="address",
    position="position",
    status="status",
    capacity="bike_stands",
    docks="available_bike_stands",
    bikes="available_bikes",
    reading="last_update",
    table_order=("name", "contract_name", "address", "position", "status",
                 "bike_stands", "available_bike_stands", "available_bikes",
                 "last_update"),
)

STATION_FEEDS = (PARIS, NANTES)
