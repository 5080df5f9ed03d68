-- Both raw files stacked with their origin, values untouched.
SELECT 'train' AS source, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passenger_train
UNION ALL
SELECT 'test', PassengerId, CAST(NULL AS INTEGER), Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked
FROM passenger_test
