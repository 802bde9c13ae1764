"""DuckDB SQL for the steps that transform saved JSON documents into hourly records."""

from tallyworks.plans.forecasts_sql import HOURLY_FORECAST
from tallyworks.plans.inputs_sql import (
    FORECASTS_CTE,
    to_celsius,
    json_number,
    json_object,
)

LOOKUP_DOCUMENTS = f"""
SELECT lookup_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
         WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' ELSE 'ok' END AS status,
    latitude, longitude
FROM (
    SELECT lookup_id, {json_object("payload")} AS doc,
        {json_number("doc", "$.coord.lat")} AS latitude, {json_number("doc", "$.coord.lon")} AS longitude
    FROM geocode_responses
)
"""

LOCATED_LOOKUPS = (
    f"WITH {FORECASTS_CTE} SELECT lookup_id, city, latitude, longitude FROM lookups"
)
HOURLY_RECORDS = f"WITH {FORECASTS_CTE} SELECT response_id, time, summary, temperature, humidity FROM elements"
PERCENTAGES = (
    f"SELECT response_id, pos, precip_pct, humidity_pct FROM ({HOURLY_FORECAST})"
)
CELSIUS_TEMPERATURES = (
    f"SELECT response_id, pos, temperature_c, apparent_c FROM ({HOURLY_FORECAST})"
)

CITY_FORECASTS = f"""
WITH {FORECASTS_CTE}
SELECT city, forecast_time, {to_celsius("temperature")} AS temperature, precip * 100 AS precipitation,
    humidity * 100 AS humidity, wind, pressure
FROM city_records
"""
