SELECT *
FROM completions
WHERE lower(rtrim(area_name, ' ')) IN ('cook inlet offshore - cio', 'kenai - ken')
