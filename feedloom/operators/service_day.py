"""Pipeline for a single service date, from raw tables to station-by-line rows."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame

from feedloom.operators import calls, routes, services, stops, timetable, validation
from feedloom.operators.by_feed import Step, feed_by_feed
from feedloom.operators.station_routes import station_routes
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import FEED_ID_COL, STOP_KEY, TRIP_KEY, FeedTables
from feedloom.session import together
from feedloom.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class FeedResults:
    """Processing output: a status for every feed, and station-by-line rows for the successful ones."""

    status: DataFrame
    station_routes: DataFrame


@dataclass(frozen=True)
class ServiceDay:
    """Tables derived from ``feeds`` for ``run_date``. For ``results``, the date may vary by ``dataset_id``.

    Properties are lazy and trigger no Spark jobs. Methods may run jobs to materialize shared intermediate results.
    """

    feeds: FeedTables
    run_date: date | Column
    rules: Rules = DEFAULT_RULES

    @cached_property
    def services(self) -> DataFrame:
        get_active_services = (
            services.active_services_add_wins
            if self.rules.additions_win
            else services.active_services
        )
        return get_active_services(
            self.feeds.calendar, self.feeds.calendar_dates, self.run_date
        )

    @cached_property
    def runs(self) -> DataFrame:
        return calls.get_active_runs(self.feeds.trips, self.feeds.routes, self.services)

    @cached_property
    def modes(self) -> DataFrame:
        return routes.get_route_modes(self.feeds.routes, self.rules)

    @cached_property
    def calls(self) -> DataFrame:
        return calls.day_calls(
            calls.get_run_calls(self.feeds.stop_times, self.runs), self.feeds.stops
        )

    @cached_property
    def platforms(self) -> DataFrame:
        counts = calls.count_platform_calls(
            calls.get_run_calls(self.feeds.stop_times, self.runs), self.rules
        )
        return calls.join_station_ids(counts, self.feeds.stops)

    @cached_property
    def timetable(self) -> DataFrame:
        return timetable.build_day_timetable(
            self.feeds.stop_times, self.runs, stops.station_ids(self.feeds.stops)
        )

    @cached_property
    def stop_timetable(self) -> DataFrame:
        return timetable.stop_timetable(
            self.feeds.stop_times, self.runs, self.feeds.stops
        )

    def feed_by_feed(
        self, *steps: Callable[["ServiceDay"], dict[str, DataFrame]]
    ) -> list[DataFrame]:
        """Run ``by_feed.feed_by_feed`` with a step that takes a ``ServiceDay``, and optionally one for large feeds."""

        def adapt_step(step: Callable[[ServiceDay], dict[str, DataFrame]]) -> Step:
            return lambda **tables: step(replace(self, feeds=FeedTables(**tables)))

        return feed_by_feed(self.feeds.by_name(), *map(adapt_step, steps))

    def timetable_with(self, stop_attributes: DataFrame) -> DataFrame:
        """Build the timetable joined with ``stop_attributes``, which needs one row per stop and a ``station_id``."""
        # Materialize first: Spark overestimates join output sizes and would treat stop_times as the smaller side.
        return timetable.build_day_timetable(
            self.feeds.stop_times,
            *materialize_all(runs=self.runs, stops=stop_attributes)
        )

    def hops(self) -> DataFrame:
        return timetable.build_trip_hops(
            self.timetable_with(stops.get_stop_stations(self.feeds.stops))
        )

    def status(self) -> DataFrame:
        """Compute only the feed statuses, reading calls just for the few feeds whose status depends on them."""
        feeds_to_check = self.feeds.only(
            validation.find_feeds_without_stop_sequence(self.feeds.feed_headers)
        )
        runs = calls.get_active_runs(
            feeds_to_check.trips, feeds_to_check.routes, self.services
        )
        peak_stop_times = calls.filter_peak_stop_times(
            feeds_to_check.stop_times, self.rules
        )
        peak_calls = peak_stop_times.join(runs, TRIP_KEY, "left_semi").join(
            feeds_to_check.stops, STOP_KEY, "left_semi"
        )
        return validation.feed_status(self.feeds, self.services, peak_calls)

    def lines(self) -> DataFrame:
        """Return the active routes with their names, modes, agencies and on-demand flags."""
        flags = calls.flag_on_demand_routes(
            calls.count_run_stop_times(
                self.feeds.stop_times, self.runs, self.feeds.stops
            )
        )
        route_details, flags = materialize_all(
            routes=routes.describe_routes(self.feeds, self.rules), flags=flags
        )
        return routes.get_active_lines(route_details, flags, self.rules)

    def results(self) -> FeedResults:
        """Compute statuses and station-by-line rows, scanning the calls and deduplicating the stops only once."""
        runs, normalized_stops = materialize_all(
            runs=self.runs,
            stops=stops.normalize_stop_names(self.feeds.stops, self.rules.names),
        )
        frequency, lines = self._frequency_and_lines(
            runs, normalized_stops.select(*STOP_KEY, "station_id")
        )
        status, lines = materialize_all(
            status=validation.feed_status(
                self.feeds, self.services, frequency.where("freq_ppm_max > 0")
            ),
            lines=routes.filter_main_mode_lines(lines, self.rules),
        )
        lines = lines.join(
            validation.get_successful_feeds(status), FEED_ID_COL, "left_semi"
        )
        return FeedResults(
            status,
            station_routes(
                frequency, lines, normalized_stops, self.run_date, self.rules
            ),
        )

    def _frequency_and_lines(
        self, runs: DataFrame, station_ids: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the peak frequencies and the active lines.

        The frequencies come from ``get_condensed_calls``, so their call counts are only valid for on-demand flags.
        """

        def compute_frequency(
            stop_times: DataFrame, runs: DataFrame, station_ids: DataFrame
        ) -> dict[str, DataFrame]:
            counts = calls.count_platform_calls(
                calls.get_condensed_calls(stop_times, runs, self.rules), self.rules
            )
            return {
                "frequency": calls.compute_peak_frequency(
                    counts.join(station_ids, STOP_KEY)
                )
            }

        (frequency,), route_details = together(
            runs.sparkSession,
            lambda: feed_by_feed(
                {
                    "stop_times": self.feeds.stop_times,
                    "runs": runs,
                    "station_ids": station_ids,
                },
                compute_frequency,
            ),
            lambda: materialize(
                routes.describe_routes(self.feeds, self.rules), "routes"
            ),
        )
        return frequency, routes.get_active_lines(
            route_details, calls.flag_on_demand_routes(frequency), self.rules
        )
