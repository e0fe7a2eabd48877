-- Products per type, inactive included; a null type is its own group.
SELECT tipo, CAST(COUNT(*) AS BIGINT) AS produtos FROM produtos GROUP BY tipo
