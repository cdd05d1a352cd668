"""Decoders that turn landed responses into bronze rows, one module per source."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from stonetrade.sources import bulletins, fx, industry, production, trade
from stonetrade.sources.base import Source

SOURCES: dict[str, Source] = {
    source.name: source
    for source in (
        trade.SOURCE,
        fx.SOURCE,
        industry.SOURCE,
        production.SOURCE,
        bulletins.SOURCE,
    )
}


@dataclass(frozen=True)
class LoadPeriod:
    """The period to load: a year range for trade records and a start date for exchange-rate quotes."""

    first_year: int = trade.STONE_SCOPE.first_year
    last_year: int = trade.STONE_SCOPE.last_year
    first_day: date = fx.DEFAULT_START_DATE

    def sources(self) -> dict[str, Source]:
        """Return `SOURCES` with the trade and FX decoders configured for this period."""
        scope = trade.Scope(first_year=self.first_year, last_year=self.last_year)
        return SOURCES | {
            "trade": replace(
                trade.SOURCE, flatten=partial(trade.decode_trade_json, scope=scope)
            ),
            "fx": replace(
                fx.SOURCE, flatten=partial(fx.decode_fx_json, first_day=self.first_day)
            ),
        }


DEFAULT_PERIOD = LoadPeriod()
