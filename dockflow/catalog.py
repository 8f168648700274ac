"""Registry of all jobs, by topic and by name."""

from dockflow.plans.demand import exports, flow, rides, stock
from dockflow.plans.intake import archiving, files, lookups, quality, upkeep
from dockflow.plans.network import graphs
from dockflow.plans.planning import (
    forecasts,
    groupings,
    period_run,
    rebalancing,
    weekly_run,
)
from dockflow.plans.popularity import counts, reports
from dockflow.plans.routing import dispatch, roads, router, stop_reports, tours, vans
from dockflow.plans.stations import dictionary, nearby
from dockflow.streaming import answers as live_answers
from dockflow.streaming import rides as live_rides

TOPICS = {
    "Intake": (
        files.trip_file_audit,
        files.trip_folder_backlog,
        files.ingest_trip_folder,
        files.load_stop_folder,
        lookups.load_station_dictionary,
        lookups.load_station_regions,
        lookups.load_road_legs,
        archiving.archive_trips,
        upkeep.trip_delivery_merge,
        upkeep.delivery_merge_report,
        upkeep.incremental_net_flow,
        upkeep.station_dictionary_upsert,
        upkeep.road_legs_upsert,
        quality.trip_quality_report,
        quality.station_coverage_audit,
    ),
    "Demand": (
        rides.prepare_trips,
        rides.select_trips,
        rides.ride_geodesic_distances,
        rides.approx_ride_time_quantiles,
        flow.hourly_net_flow,
        flow.net_flow_matrix,
        flow.regional_net_flow,
        flow.station_flow_flags,
        flow.hourly_station_counts,
        flow.located_station_counts,
        flow.region_transfers,
        flow.weekly_imbalance_rollup,
        stock.station_stock_projection,
        stock.chronic_imbalance,
        stock.weekday_hour_demand,
        stock.peak_bikes_in_use,
        stock.rides_saved_by_visits,
        stock.optimise_opening_stock,
        exports.station_flow_export,
        exports.regional_demand_export,
    ),
    "Popularity": (
        reports.popularity_report,
        reports.period_popularity_reports,
        counts.od_counts,
        counts.departure_counts,
        counts.arrival_counts,
        counts.top_hotspots,
        counts.station_rank_changes,
        counts.one_way_paths,
        counts.approx_distinct_paths,
        counts.approx_popular_paths,
    ),
    "Stations": (
        dictionary.station_dictionary,
        dictionary.reconcile_stations,
        dictionary.station_history,
        nearby.nearest_surplus_stations,
        nearby.assign_missing_regions,
        nearby.match_undocked_ends,
        nearby.colocated_station_sites,
    ),
    "Routing": (
        router.hourly_route_requests,
        router.request_stop_folder,
        router.hotspot_tour_requests,
        router.path_route_requests,
        router.pending_pair_requests,
        router.parse_router_responses,
        router.parse_router_folder,
        router.route_itineraries,
        router.router_retry_report,
        vans.located_stops,
        vans.hourly_van_routes,
        dispatch.fleet_van_routes,
        vans.van_route_report,
        stop_reports.report_stop_folder,
        vans.van_shift_summary,
        vans.rebalancing_cost_per_ride,
        vans.listed_route_overruns,
        vans.schedule_coverage,
        tours.station_pair_tours,
        tours.pair_tour_savings,
        tours.hotspot_tours,
        tours.station_inspection_tours,
        roads.path_distances,
        roads.travel_cost_matrix,
        roads.road_detours,
        roads.depot_site_ranking,
        roads.learn_drive_times,
    ),
    "Networks": (
        graphs.station_islands,
        graphs.bike_traps,
        graphs.long_run_bike_shares,
        graphs.flow_communities,
        graphs.quickest_road_paths,
        graphs.rebalancing_transfers,
    ),
    "Planning": (
        forecasts.forecast_daily_departures,
        forecasts.forecast_hourly_net_flow,
        forecasts.predict_gaining_stations,
        groupings.geographic_regions,
        groupings.station_usage_clusters,
        rebalancing.optimise_city_division,
        rebalancing.optimise_stop_schedule,
        rebalancing.end_to_end_rebalancing_plan,
        weekly_run.weekly_planning_run,
        period_run.period_demand_run,
    ),
    "Streams": (
        live_rides.stream_trip_intake,
        live_rides.stream_station_flow,
        live_rides.stream_region_balance,
        live_rides.stream_daily_hotspots,
        live_rides.stream_shortage_alerts,
        live_rides.stream_pickup_surges,
        live_answers.stream_pair_tour_results,
        live_answers.stream_route_readiness,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
