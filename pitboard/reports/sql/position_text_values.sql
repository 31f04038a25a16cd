-- uses: typed_results
SELECT DISTINCT positionText FROM typed_results
