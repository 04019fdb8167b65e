-- uses: serving_warnings
SELECT county, severity, severity_level, description FROM serving_warnings
