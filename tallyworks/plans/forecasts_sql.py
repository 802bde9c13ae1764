"""DuckDB reference SQL for the location and forecast queries."""

from tallyworks.plans.inputs_sql import (
    FORECASTS_CTE,
    to_celsius,
    json_number,
    whole_seconds,
)

_SERIES_CTE = f"""
    series AS (
        UNPIVOT (
            SELECT city, forecast_time, {to_celsius("temperature")}::DOUBLE AS temperature, precip * 100 AS precipitation,
                humidity * 100 AS humidity, wind, pressure
            FROM city_records
        ) ON temperature, precipitation, humidity, wind, pressure INTO NAME metric VALUE reading
    )"""

_LATEST_PER_HOUR_WINDOW = (
    "PARTITION BY latitude, longitude, time ORDER BY fetched_at DESC, response_id DESC"
)

CITY_LOCATIONS = f"WITH {FORECASTS_CTE} SELECT * FROM cities"

NEAREST_FORECASTS = f"""
WITH {FORECASTS_CTE},
sites AS (
    SELECT DISTINCT response_id, fetched_at, latitude, longitude FROM records
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT city, sites.*, radians(cities.latitude) AS a, radians(sites.latitude) AS b,
        radians(sites.longitude - cities.longitude) AS east
    FROM cities LEFT JOIN sites ON true
)
SELECT city, response_id, latitude, longitude, 6371 * atan2(
    sqrt((cos(b) * sin(east)) ** 2 + (cos(a) * sin(b) - sin(a) * cos(b) * cos(east)) ** 2),
    sin(a) * sin(b) + cos(a) * cos(b) * cos(east)
) AS distance_km
FROM pairs
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(1000 * distance_km), fetched_at DESC, response_id DESC) = 1
"""

HOURLY_FORECAST = f"""
WITH {FORECASTS_CTE}
SELECT response_id, pos, latitude, longitude, forecast_time, summary, precip * 100 AS precip_pct,
    humidity * 100 AS humidity_pct, {to_celsius("temperature")} AS temperature_c, {to_celsius("apparent")} AS apparent_c,
    wind AS wind_speed, pressure
FROM elements
"""

FORECAST_SERIES = f"WITH {FORECASTS_CTE}, {_SERIES_CTE} SELECT * FROM series"

METRIC_RANGE = f"""
WITH {FORECASTS_CTE}, {_SERIES_CTE}
SELECT city, metric, min(reading) AS lowest, max(reading) AS highest,
    CASE metric WHEN 'temperature' THEN lowest WHEN 'pressure' THEN lowest - 10 ELSE 0 END AS range_low,
    CASE metric WHEN 'temperature' THEN highest ELSE highest + 10 END AS range_high
FROM series GROUP BY city, metric
"""

LATEST_HOURLY_FORECASTS = f"""
WITH {FORECASTS_CTE}
SELECT latitude, longitude, forecast_time, response_id, timezone('UTC', fetched_at) AS fetched_at,
    {to_celsius("temperature")} AS temperature_c, precip * 100 AS precip_pct
FROM placed_records QUALIFY row_number() OVER ({_LATEST_PER_HOUR_WINDOW}) = 1
"""

DAILY_SUMMARY = f"""
WITH {FORECASTS_CTE}
SELECT city, forecast_time::DATE AS forecast_date, count(*) AS n_hours,
    {to_celsius("min(temperature)")} AS low_c, {to_celsius("max(temperature)")} AS high_c,
    max(precip) * 100 AS max_precip_pct, avg(humidity) * 100 AS mean_humidity_pct, max(wind) AS max_wind
FROM city_records GROUP BY ALL
"""

RAIN_SPELLS = f"""
WITH {FORECASTS_CTE},
wet AS (
    SELECT *, time - 3600 * row_number() OVER (PARTITION BY response_id, time % 3600 ORDER BY time) AS spell
    FROM current_records WHERE precip >= 0.5
)
SELECT latitude, longitude, min(forecast_time) AS starts_at, max(forecast_time) + INTERVAL 1 HOUR AS ends_at,
    count(*) AS n_hours, max(precip) * 100 AS peak_pct
FROM wet GROUP BY latitude, longitude, spell
"""

REVISION_DRIFT = f"""
WITH {FORECASTS_CTE},
revisions AS (
    SELECT ceil((time * 1000000 - epoch_us(fetched_at)) / 3600e6)::BIGINT AS lead_hours,
        (first(temperature) OVER newest - temperature) * 5 / 9 AS revision
    FROM placed_records WHERE temperature IS NOT NULL
    WINDOW newest AS ({_LATEST_PER_HOUR_WINDOW}) QUALIFY fetched_at < first(fetched_at) OVER newest
)
SELECT lead_hours, count(*) AS n, avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision,
    max(abs(revision)) AS max_abs_revision
FROM revisions GROUP BY ALL
"""

AS_OF_FORECASTS = f"""
WITH {FORECASTS_CTE},
answers AS (SELECT response_id, latitude, longitude, fetched_at, list(time) AS times FROM placed_records GROUP BY ALL)
SELECT lookup_id, city, response_id, (epoch_us(l.fetched_at) - epoch_us(a.fetched_at)) // 1000000 AS age_seconds,
    list_contains(times, floor(epoch(l.fetched_at) / 3600)::BIGINT * 3600) IS TRUE AS covers_now
FROM lookups l
LEFT JOIN answers a ON a.latitude = l.latitude AND a.longitude = l.longitude AND a.fetched_at < l.fetched_at
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY a.fetched_at DESC, response_id DESC) = 1
"""

RESPONSE_AUDIT = f"""
WITH {FORECASTS_CTE},
counts AS (
    SELECT response_id, count(*) AS n_records, count(*) - count(time) AS n_untimed,
        count(time) - count(DISTINCT time) AS n_repeated,
        max(time // 3600) - min(time // 3600) + 1 - count(DISTINCT time // 3600) AS n_missing_hours,
        count(*) - count(precip + temperature + apparent + humidity + wind + pressure) AS n_incomplete
    FROM elements GROUP BY ALL
)
SELECT response_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN data IS NULL THEN 'no_hourly' WHEN len(data) = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    coalesce(COLUMNS('^n_'), 0)
FROM responses LEFT JOIN counts USING (response_id)
"""

ALL_HOURLY_FIELDS = f"""
WITH {FORECASTS_CTE},
fields AS (
    SELECT response_id, pos, element, unnest(list_distinct(json_keys(element))) AS field_name
    FROM (SELECT response_id, generate_subscripts(data, 1) AS pos, unnest(data) AS element FROM responses)
),
valued AS (
    SELECT *, element -> ('$."' || field_name || '"') AS value, {json_number("value", "$")} AS number
    FROM fields WHERE field_name NOT IN ('time', 'icon')
)
SELECT response_id, pos, field_name,
    make_timestamp({whole_seconds(json_number("element", "$.time"), 0, 9_999_999_999)} * 1000000) AS forecast_time,
    CASE WHEN field_name IN ('precipProbability', 'humidity') THEN number * 100
         WHEN field_name IN ('temperature', 'apparentTemperature') THEN round_even((number - 32) * (5::DOUBLE / 9), 0)
         ELSE number END AS number_value,
    CASE WHEN number IS NULL THEN value ->> '$' END AS text_value
FROM valued
"""

CITY_OUTCOMES = f"""
WITH {FORECASTS_CTE},
asked AS (SELECT city, count(*) AS n_lookups FROM geocode_responses WHERE city IS NOT NULL GROUP BY city)
SELECT city, CASE WHEN lookup_id IS NULL THEN 'no_location' WHEN response_id IS NULL THEN 'no_forecast' ELSE 'ok' END
    AS status, n_lookups, lookup_id, response_id, count(time) AS n_hours,
    count(temperature) + count(precip) + count(humidity) + count(wind) + count(pressure) AS n_readings
FROM asked LEFT JOIN cities USING (city) LEFT JOIN current_records USING (latitude, longitude)
GROUP BY city, n_lookups, lookup_id, response_id
"""
