-- An area's establishments in two consecutive calendar years, once per scenario.
-- uses: scenario_series establishment_series
SELECT scenario, own.zip, own.year, own.year <= cutoff AS trains, before.est AS earlier,
       own.est AS later
FROM scenario_series AS own
JOIN establishment_series AS before ON before.zip = own.zip AND before.year = own.year - 1
