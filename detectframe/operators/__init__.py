"""DataFrame -> DataFrame operators: annotations, boxes, ordering, targets, predictions, loss, anchors, images, logs, models."""
