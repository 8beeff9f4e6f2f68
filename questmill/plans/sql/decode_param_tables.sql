-- uses: versioned_cells
SELECT * EXCLUDE (version, latest_version) FROM versioned_cells WHERE version = latest_version
