-- uses: gauge_levels
-- Per level measure the smallest level that at least 90% of its levels don't exceed.
SELECT measure, quantile_disc(water_level, 0.9) AS threshold FROM gauge_levels GROUP BY measure
