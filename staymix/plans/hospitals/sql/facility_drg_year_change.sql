WITH yearly AS (
    SELECT facility_id, apr_drg_code, discharge_year, count(*) AS stays, avg(died) AS death_rate, avg(days) AS mean_days
    FROM stay WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL GROUP BY ALL
)
SELECT this.*, previous.stays AS previous_stays, previous.death_rate AS previous_death_rate,
    previous.mean_days AS previous_mean_days, this.stays / previous.stays AS volume_ratio
FROM yearly this LEFT JOIN yearly previous ON previous.facility_id = this.facility_id
    AND previous.apr_drg_code = this.apr_drg_code AND previous.discharge_year = this.discharge_year - 1
