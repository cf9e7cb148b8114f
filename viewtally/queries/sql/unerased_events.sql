-- uses: erasure_marks
SELECT * FROM erasure_marks WHERE NOT erased
