-- Document id as a 32-bit integer and file name as a double where they are numbers.
SELECT _id.oid AS oid,
       TRY_CAST(trim(_id.oid) AS INTEGER) AS oid_int,
       TRY_CAST(trim(filename) AS DOUBLE) AS filename_double
FROM track_features
