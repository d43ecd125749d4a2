-- After all repairs the streams must give the batch training set.
SELECT * FROM @retrieval/driver_training_set
