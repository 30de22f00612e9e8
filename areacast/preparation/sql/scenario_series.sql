-- The establishment series once per scenario.
-- uses: establishment_series
SELECT unnest(['short', 'long']) AS scenario, unnest([2020, 2018]) AS cutoff, *
FROM establishment_series
