SELECT unnest(if(predicted_delay = 1, ['all', 'highrisk', 'highrisk_csv'], ['all'])) AS export_name, *
FROM past_predictions
