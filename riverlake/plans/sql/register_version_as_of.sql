-- uses: register_all_versions
SELECT * FROM register_all_versions WHERE _version = 0
