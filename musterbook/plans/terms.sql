-- The vocabulary that the SQL beside each job builds on. It is written for clarity, not for size.
-- DuckDB has no full case folding; lower case with the sharp s spelled out stands in for it.
WITH
task_venue AS (
    SELECT task, min(rule_no) AS rule_no, arg_min(location, rule_no) AS location,
        count(*) AS rules_matched
    FROM (SELECT task FROM signups UNION SELECT task FROM signup_changes)
    JOIN venue_rules ON contains(task, keyword)
    GROUP BY task
),
usable_change AS (
    SELECT DISTINCT * FROM signup_changes
    WHERE src_ord IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'cancel')
),
winning_change AS (
    SELECT * FROM usable_change
    QUALIFY row_number() OVER (PARTITION BY src_ord ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM signups ANTI JOIN winning_change USING (src_ord)
    UNION ALL BY NAME
    SELECT change_id AS last_change_id, * EXCLUDE (change_id, change_kind, changed_at)
    FROM winning_change WHERE change_kind = 'upsert'
),
-- Signups and catalog rows, before and after their changes, so that parsing is stated once.
source_row AS (
    SELECT 'signups' AS source, s.*, location FROM signups s LEFT JOIN task_venue USING (task)
    UNION ALL BY NAME
    SELECT 'merged' AS source, m.*, location FROM merged m LEFT JOIN task_venue USING (task)
    UNION ALL BY NAME
    SELECT 'shifts' AS source, * FROM shifts
    UNION ALL BY NAME
    SELECT 'sheet' AS source, nullif(task, '') AS task, nullif(location, '') AS location,
        shift_date, start_time,
        if(regexp_full_match(spots, '[0-9]{1,9}'), try_cast(spots AS INTEGER), NULL) AS spots
    FROM shift_sheet
),
clock AS (
    SELECT text, part.h::INTEGER % 12 * 60 + part.m::INTEGER + if(upper(part.half) = 'P', 720, 0)
        AS minutes
    FROM (
        SELECT DISTINCT text, regexp_extract(
            text, '^(0?[1-9]|1[0-2]):([0-5]?[0-9])[ \t-\r]+([AaPp])[Mm]$', ['h', 'm', 'half'])
            AS part
        FROM (SELECT unnest([start_time, end_time]) AS text FROM source_row)
    )
    WHERE part.h <> ''
),
titled AS (
    SELECT location, array_to_string(list_transform(
        regexp_extract_all(location, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), '')
        AS roster_location
    FROM (SELECT location FROM shifts UNION SELECT location FROM venue_rules)
),
parsed AS (
    SELECT r.* EXCLUDE (shift_date),
        shift_date AS raw_date,
        CASE WHEN regexp_full_match(r.shift_date, '\d{4}/\d\d/\d\d')
            THEN try_strptime(r.shift_date, '%Y/%m/%d')::DATE END AS shift_date,
        starts.minutes AS start_min,
        ends.minutes AS end_min,
        replace(lower(location), 'ß', 'ss') AS location_key,
        replace(lower(task), 'ß', 'ss') AS task_key,
        roster_location
    FROM source_row r
    LEFT JOIN clock starts ON starts.text = start_time
    LEFT JOIN clock ends ON ends.text = end_time
    LEFT JOIN titled USING (location)
),
timed AS (
    SELECT *,
        shift_date IS NOT NULL AND start_min IS NOT NULL AND location_key IS NOT NULL
            AND task_key IS NOT NULL AS has_key,
        year(shift_date)::INTEGER AS season,
        split_part(task_key, ' - ', 1) AS role,
        strftime(TIMESTAMP '2000-01-01' + to_minutes(start_min), '%I:%M %p') AS padded_start,
        strftime(TIMESTAMP '2000-01-01' + to_minutes(end_min), '%I:%M %p') AS padded_end,
        abs(end_min - start_min) / 60 AS duration_hours,
        shift_date + to_minutes(start_min) AS starts_at,
        starts_at + to_minutes(nullif((end_min - start_min + 1440) % 1440, 0)) AS ends_at
    FROM parsed
),
offer AS (
    SELECT src_ord, task, location, roster_location, shift_date, start_min, location_key, task_key,
        season, role, padded_start, padded_end, duration_hours, starts_at, ends_at, spots,
        website_updated
    FROM timed WHERE source = 'shifts' AND has_key AND spots > 0
),
slot AS (
    SELECT * RENAME (src_ord AS shift_ord), row_number() OVER (
        PARTITION BY shift_date, start_min, location_key, task_key
        ORDER BY location, task, src_ord, slot_no) AS seat
    FROM (SELECT *, unnest(generate_series(1, spots))::INTEGER AS slot_no FROM offer)
),
cleaned AS (
    SELECT * EXCLUDE (spots, duration, website_updated) REPLACE (
            coalesce(email, 'NONE') AS email,
            coalesce(first_name, ' ') AS first_name,
            coalesce(last_name, ' ') AS last_name,
            if(isfinite(hours), hours, NULL) AS hours),
        t.email AS raw_email,
        replace(lower(nullif(trim(t.email, blanks), '')), 'ß', 'ss') AS address,
        replace(lower(nullif(trim(requester, blanks), '')), 'ß', 'ss') AS recruiter,
        regexp_extract_all(signup_raw, '[^ \t-\r]+')[1] AS signup_date,
        regexp_extract_all(signup_raw, '[^ \t-\r]+')[2] AS signup_time,
        CASE WHEN regexp_full_match(signup_raw, moment_pattern)
            THEN try_strptime(signup_raw, '%Y/%m/%d %H:%M:%S') END AS signed_at,
        CASE WHEN regexp_full_match(checkin_raw, moment_pattern)
            THEN try_strptime(checkin_raw, '%Y/%m/%d %H:%M:%S') END AS checked_in_at
    FROM (
        SELECT *, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)) AS blanks,
            '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d' AS moment_pattern
        FROM timed WHERE who IS NOT NULL
    ) t
),
placed AS (
    SELECT c.*, shift_ord, slot_no, shift_ord IS NOT NULL AS seated
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, shift_date, start_min, location_key, task_key
            ORDER BY task, first_name, src_ord) AS seat
        FROM cleaned
    ) c
    LEFT JOIN slot USING (shift_date, start_min, location_key, task_key, seat)
),
claimed AS (SELECT * FROM placed WHERE source = 'signups'),
claimed_after_changes AS (SELECT * FROM placed WHERE source = 'merged'),
logged AS (
    SELECT src_ord, start_min, 'Harvest Games' AS event, task, description, location, quantity,
        shift_date, padded_start AS start_time, padded_end AS end_time, hours,
        sha256(to_json([email, who, first_name, last_name])::VARCHAR) AS person_id,
        email, who, first_name, last_name, spots_claimed, assigners, requester, comment, phone,
        shirt_size, signup_date, signup_time
    FROM claimed
),
person AS (
    SELECT person_id, email, who, first_name, last_name, count(*) AS signups,
        min(src_ord) AS first_ord, coalesce(sum(hours), 0) AS hours_worked,
        count(hours) AS num_shifts,
        coalesce(string_agg(comment, chr(10) ORDER BY src_ord), '') AS comments
    FROM logged GROUP BY ALL
),
roster AS (
    SELECT shift_ord, slot_no, c.src_ord AS signup_ord, c.src_ord IS NOT NULL AS filled,
        s.shift_date, s.start_min, s.location_key, s.task_key, s.season, s.role,
        s.starts_at, s.ends_at, s.padded_start AS start_time,
        if(filled, c.task, s.task) AS task,
        if(filled, c.roster_location, s.roster_location) AS location,
        if(filled, c.padded_end, s.padded_end) AS end_time,
        if(filled, c.duration_hours, s.duration_hours) AS duration_hours,
        if(filled, NULL, s.website_updated) AS website_updated,
        if(filled, [email, who, first_name, last_name], NULL) AS holder,
        email, who, first_name, last_name, shirt_size
    FROM slot s LEFT JOIN claimed c USING (shift_ord, slot_no)
),
shift_status AS (
    SELECT shift_date, start_min, location_key, task_key,
        coalesce(offered, 0) AS slots, coalesce(wanted, 0) AS signups,
        least(slots, signups) AS filled_slots, slots - filled_slots AS open_slots,
        signups - filled_slots AS waiting
    FROM (SELECT shift_date, start_min, location_key, task_key, count(*) AS offered
        FROM slot GROUP BY ALL)
    FULL JOIN (SELECT shift_date, start_min, location_key, task_key, count(*) AS wanted
        FROM claimed WHERE has_key GROUP BY ALL)
    USING (shift_date, start_min, location_key, task_key)
),
coverage AS (
    SELECT *, total_slots - filled_slots AS unfilled_slots,
        filled_slots / nullif(total_slots, 0) AS fill_ratio
    FROM (
        SELECT strftime(shift_date, '%Y/%m/%d') AS day, location,
            count(DISTINCT holder) AS unique_volunteers, count(signup_ord) AS filled_slots,
            count(*) AS total_slots
        FROM roster GROUP BY ALL
        UNION ALL
        SELECT 'All Days', 'All Locations', (SELECT count(DISTINCT who) FROM signups),
            count(signup_ord), count(*)
        FROM roster
    )
),
contact AS (
    SELECT email, src_ord, first_name, last_name, signup_date, signup_time,
        count(*) OVER (PARTITION BY email) AS signups
    FROM claimed
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY signup_date, signup_time, src_ord) = 1
),
signup_finding AS (
    SELECT src_ord, finding, finding NOT IN ('missing_email', 'multi_spot') AS fatal, task,
        raw_date AS shift_date, start_time, who, email
    FROM (
        SELECT *, unnest([
            if(location IS NULL, 'unknown_venue', NULL),
            if(shift_date IS NULL, 'bad_date', NULL),
            if(start_min IS NULL, 'bad_start', NULL),
            if(end_min IS NULL, 'bad_end', NULL),
            if(signup_time IS NULL, 'bad_signup_time', NULL),
            if(raw_email IS NULL, 'missing_email', NULL),
            if(spots_claimed IS DISTINCT FROM 1, 'multi_spot', NULL)]) AS finding
        FROM claimed
    )
    WHERE finding IS NOT NULL
),
catalog_finding AS (
    SELECT src_ord, finding, task, location, raw_date AS shift_date, start_time, end_time, spots
    FROM (
        SELECT *, unnest([
            if(task IS NULL, 'missing_task', NULL),
            if(location IS NULL, 'missing_location', NULL),
            if(spots IS NULL, 'missing_spots', NULL),
            if(shift_date IS NULL, 'bad_date', NULL),
            if(start_min IS NULL, 'bad_start', NULL),
            if(end_min IS NULL, 'bad_end', NULL)]) AS finding
        FROM timed WHERE source = 'shifts'
    )
    WHERE finding IS NOT NULL
)
